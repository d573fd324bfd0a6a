"""Context-mixing entropy coder for token ids, many blocks in step.

Every block is coded by itself. It begins with the ids it holds and how often each comes; from
there on an id is its first place among the block's sorted ids. Three predictions are mixed for
each id: what followed the last two ids (order 2), what followed the last id (order 1), and how
often each id comes (order 0). The probability of an id is the sum of what the three give it,
weighted by how often each context order is right in the block where it is as sure as now. These
weights stand behind the block's ids.

Blocks of one call advance together, one id a step, as lanes of numpy arrays. Coding is by
asymmetric numeral systems, which write backwards what will be read forwards.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 4096  # ids in a block at most; also the number of places that order 0 shares out
_TOTAL = 20  # bits of a probability: 12 for places, 8 for weights
_MASK = (1 << _TOTAL) - 1
_AT_ONCE = 16  # blocks whose predictions are made together
_START = 1 << 21  # a state is at least this and below 2**53, so floats divide it exactly
_LOW = (1 << 32) - 1
_ID, _COUNT = (1 << 25) - 1, (1 << 13) - 1
_SURE_TWO, _SURE_ONE = 2 << 26, 1 << 26  # on an id that order 2 or 1 guessed


def _packed(ids: np.ndarray, counts: np.ndarray) -> bytes:
    """Rising ids and their counts, as small steps where possible."""
    values = np.concatenate([ids[:1], ids[1:] - ids[:-1] - 1, counts - 1]).astype(np.int64)
    large = values[values > 254].astype("<u4")
    small = np.minimum(values, 255).astype(np.uint8).tobytes()
    pack = zlib.compressobj(1, wbits=-15, strategy=zlib.Z_HUFFMAN_ONLY)
    body = pack.compress(small) + pack.flush()
    return np.array([len(ids), len(large), len(body)], "<u2").tobytes() + large.tobytes() + body


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """The ids and counts at the head of a coded block, and where its words begin."""
    distinct, large, size = np.frombuffer(data, "<u2", 3).tolist()
    body = 6 + 4 * large
    values = np.frombuffer(zlib.decompress(data[body : body + size], -15), np.uint8).astype(np.int64)
    values[values == 255] = np.frombuffer(data, "<u4", large, 6)
    return np.cumsum(values[:distinct] + 1) - 1, values[distinct:] + 1, body + size


def _slots(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Where a lane keeps what followed its last two ids."""
    return last * np.int32(1229) + before & np.int32(BLOCK - 1)


def _rooms(two: np.ndarray, one: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weight of order 0 (1 at least), and where the rooms of both guesses end in the whole."""
    by_two, by_one = shares >> 8, shares & 255
    rest = 256 - by_two - by_one
    room_two = (by_two << 12) + rest * (two & _COUNT)
    return rest, room_two, room_two + (by_one << 12) + rest * (one & _COUNT)


def _followed(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row: places that have the slot of an earlier one, and the latest such place, in the flat array."""
    order = np.argsort(slots.astype(np.uint16), axis=1, kind="stable")
    order += np.arange(len(slots))[:, None] * slots.shape[1]
    sorted_slots = slots.ravel().take(order)
    same = sorted_slots[:, 1:] == sorted_slots[:, :-1]
    return order[:, 1:][same], order[:, :-1][same]


def _placed(now: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each id of some blocks (one a row) stands in the whole, how much room it has, and each block's shares.

    An id is one number: its first place and, in the lower 13 bits, how many places it has.
    Guesses stand first, then the others by place.
    """
    last = np.zeros_like(now)
    last[:, 1:] = now[:, :-1] >> 13
    before = np.zeros_like(now)
    before[:, 1:] = last[:, :-1]
    guesses, links = [], [_followed(_slots(last, before)), _followed(last)]
    for later, earlier in links:
        guess = np.zeros_like(now)
        guess.ravel()[later] = now.ravel().take(earlier)
        guesses.append(guess)
    two, one = guesses
    differ = two != one
    one *= differ  # a guess that both make counts once
    hits = is_two, is_one = (now == two) & (now > 0), (now == one) & (now > 0)
    state = differ * np.int32(4) + np.arange(0, 8 * len(now), 8, dtype=np.int32)[:, None]
    for (later, earlier), hit, sure in zip(links, hits, (2, 1), strict=True):
        state.ravel()[later] += hit.ravel().take(earlier) * np.int32(sure)
    seen = np.maximum(np.bincount(state.ravel(), minlength=8 * len(now)), 1)
    by_two, by_one = (np.bincount(state[hit], minlength=8 * len(now)) * 255 // seen for hit in hits)
    shares = (by_two << 8 | by_one).astype(np.int32)
    rest, room_two, guessed = _rooms(two, one, shares.take(state))
    others = (now >> 13) - (two < now) * (two & _COUNT) - (one < now) * (one & _COUNT)
    start = np.where(is_one, room_two, guessed + rest * others) * ~is_two
    size = np.where(is_two, room_two, np.where(is_one, guessed - room_two, rest * (now & _COUNT)))
    return start, size, shares.reshape(-1, 8)


def _active(lengths: np.ndarray) -> list[int]:
    """How many lanes, in falling order of length, still have an id at each step."""
    return np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left").tolist()


def _shared_out(counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each id if those of a block of ``n`` share all places, and how many it gets."""
    ends = np.cumsum(counts)
    if n < BLOCK:
        ends = -(-ends * BLOCK // n)
        counts = np.append(ends[0], ends[1:] - ends[:-1])
    return ends - counts, counts


def _numbered(places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (places << 13 | sizes).astype(np.int32)


def encode(blocks: list[np.ndarray]) -> list[bytes]:
    """Codes each block of up to ``BLOCK`` ids (0 to 2**31 - 1) by itself."""
    lengths = np.array([len(b) for b in blocks], np.int64)
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    lanes, active = len(order), _active(lengths[order])
    starts, sizes = (np.zeros((len(active), lanes), np.int32) for _ in range(2))
    heads = []
    for at in range(0, lanes, _AT_ONCE):
        some = order[at : at + _AT_ONCE]
        ids, known = np.zeros((len(some), lengths[some[0]]), np.int32), []
        for row, i in enumerate(some):
            by_id = np.argsort(blocks[i])
            ranked = blocks[i][by_id]
            first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
            counts = np.append(first[1:], len(ranked)) - first
            ids[row, by_id] = np.repeat(_numbered(*_shared_out(counts, len(ranked))), counts)
            known.append(_packed(ranked[first], counts))
        start, size, shares = _placed(ids)
        starts[: ids.shape[1], at : at + len(some)], sizes[: ids.shape[1], at : at + len(some)] = start.T, size.T
        heads += [head + mine.tobytes() for head, mine in zip(known, shares.astype("<u2"), strict=True)]
    state = np.full(lanes, _START, np.int64)
    words, at = np.zeros((lanes, len(active) + 2), np.uint32), np.full(lanes, len(active))
    for n, start, size in zip(reversed(active), starts[::-1], sizes[::-1], strict=True):
        mine, start, size = state[:n], start[:n], size[:n]
        full = np.flatnonzero(mine >> 33 >= size)
        at[full] -= 1
        words[full, at[full]] = mine[full] & _LOW
        mine[full] >>= 32
        mine += (mine / size).astype(np.int64) * ((1 << _TOTAL) - size) + start
    words[:, -2], words[:, -1] = state & _LOW, state >> 32
    out = [b""] * len(blocks)
    for row, i in enumerate(order):
        out[i] = heads[row] + words[row, -2:].astype("<u4").tobytes() + words[row, at[row] : -2].astype("<u4").tobytes()
    return out


def decode(coded: list[bytes], lengths: np.ndarray) -> list[np.ndarray]:
    """The ids of each block, given how many it has."""
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    lanes, active = len(order), _active(lengths[order])
    ids, known = np.zeros((lanes, BLOCK), np.int32), np.zeros((lanes, BLOCK), np.int32)
    words = np.zeros((lanes, max(map(len, coded), default=0) // 4 + 1), np.uint32)
    shares = np.zeros((lanes, 8), np.int32)
    for row, i in enumerate(order):
        mine, counts, begin = _unpacked(coded[i])
        places, sizes = _shared_out(counts, lengths[i])
        ids[row], known[row, places] = np.repeat(_numbered(places, sizes), sizes), mine
        shares[row] = np.frombuffer(coded[i], "<u2", 8, begin)
        mine = np.frombuffer(coded[i][begin + 16 :], "<u4")
        words[row, : len(mine)] = mine
    state = words[:, 0].astype(np.int64) + (words[:, 1].astype(np.int64) << 32)
    at, out, ids = np.full(lanes, 2), np.zeros((len(active), lanes), np.int16), ids.ravel()
    after_two, after_one = (np.zeros(lanes * BLOCK, np.int32) for _ in range(2))  # what followed a context
    bases, states, last, before = np.arange(lanes) * BLOCK, np.arange(lanes) * 8, np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
    for n, row in zip(active, out, strict=True):
        mine, base, last, before = state[:n], bases[:n], last[:n], before[:n]
        slot_two, slot_one = base + _slots(last, before), base + last
        two, one = after_two.take(slot_two), after_one.take(slot_one)
        sure = (two & _SURE_TWO | one & _SURE_ONE) >> 26
        two &= _ID
        one &= _ID
        differ = two != one
        one *= differ
        rest, room_two, guessed = _rooms(two, one, shares.take(states[:n] + (sure + differ * np.int32(4))))
        value = (mine & _MASK).astype(np.int32)
        within = value - guessed
        place, passed = (within / rest).astype(np.int32), np.int32(0)
        for guess in (np.minimum(two, one), np.maximum(two, one)):
            more = (place >= guess >> 13) * (guess & _COUNT)
            place += more
            passed = passed + more
        now = ids.take(base + place, mode="clip")  # guesses have no such place
        within -= rest * ((now >> 13) - passed)
        size = rest * (now & _COUNT)
        right = np.flatnonzero(value < guessed)
        is_two, room = value[right] < room_two[right], room_two[right]
        within[right] = value[right] - room * ~is_two
        size[right] = np.where(is_two, room, guessed[right] - room)
        now[right] = np.where(is_two, two[right] | _SURE_TWO, one[right] | _SURE_ONE)
        mine[:] = (mine >> _TOTAL) * size + within
        empty = np.flatnonzero(mine < _START)
        mine[empty] = mine[empty] << 32 | words[empty, at[empty]]
        at[empty] += 1
        after_two[slot_two] = now
        after_one[slot_one] = now
        last, before = now >> 13 & np.int32(BLOCK - 1), last
        row[:n] = last
    result = [np.empty(0, np.int32)] * len(coded)
    for row, (i, places) in enumerate(zip(order, np.ascontiguousarray(out.T), strict=True)):
        result[i] = known[row, places[: lengths[i]]]
    return result
