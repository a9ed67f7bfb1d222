"""Front-coded runs of sorted strings, and their merge by a loser tree that knows prefixes."""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: int, b: int, width: int) -> int:
    """Equal leading bytes of two strings held as big-endian numbers of ``width`` bytes."""
    return width - ((a ^ b).bit_length() + 7) // 8


def encode_run(strings: list[bytes], width: int) -> tuple[bytes, bytes]:
    """Front-code sorted strings: the bytes shared with the one before, and the joined rest."""
    shared, rest, last = bytearray(), [], b""
    before = 0
    for s in strings:
        now = int.from_bytes(s.ljust(width, b"\0"), "big")
        same = min(common_prefix(before, now, width), len(s), len(last)) if last else 0
        shared.append(same)
        rest.append(s[same:])
        before, last = now, s
    return bytes(shared), b"".join(rest)


def decode_run(shared: bytes, lengths: bytes, rest: bytes, width: int) -> list[int]:
    """The strings of a front-coded run as numbers, padded with zero bytes to ``width``."""
    out, at, last = [], 0, b""
    for same, length in zip(shared, lengths):
        more = length - same
        last = last[:same] + rest[at:at + more]
        at += more
        out.append(int.from_bytes(last, "big") << 8 * (width - length))
    return out


def merge_runs(runs: list[list[int]], width: int) -> Iterator[tuple[int, int]]:
    """Merge sorted runs; yield (run, bytes shared with the string before) in sorted order.

    Every loser keeps the length of the prefix it shares with the string that beat it. A
    contender that shares more with the last output than a loser does is smaller without
    a look at either string; only equal lengths need a comparison, beyond that prefix.
    """
    size = 1
    while size < len(runs):
        size *= 2
    runs = runs + [[]] * (size - len(runs))
    head = [run[0] if run else 0 for run in runs]
    place = [0] * size
    # shares[i] < 0: the run is used up and loses to all others.
    loser, shares = [0] * size, [0] * size

    def build(node: int) -> tuple[int, int]:
        if node >= size:
            return node - size, 0 if runs[node - size] else -1
        (a, x), (b, y) = build(2 * node), build(2 * node + 1)
        if y < 0 or x < 0:
            (a, x), (b, y) = ((a, x), (b, y)) if y < 0 else ((b, y), (a, x))
        else:
            if head[b] < head[a]:
                a, b = b, a
            y = common_prefix(head[a], head[b], width)
            x = 0
        loser[node], shares[node] = b, y
        return a, x

    run, same = build(1)
    while same >= 0:
        yield run, same
        own, last = runs[run], head[run]
        place[run] += 1
        if place[run] < len(own):
            head[run] = own[place[run]]
            same = width - ((last ^ head[run]).bit_length() + 7) // 8
        else:
            same = -1
        node = (run + size) >> 1
        while node:
            other = shares[node]
            if other > same:
                loser[node], run = run, loser[node]
                shares[node], same = same, other
            elif other == same and same >= 0:
                rival = loser[node]
                a, b = head[run], head[rival]
                shares[node] = width - ((a ^ b).bit_length() + 7) // 8
                if b < a:
                    loser[node], run = run, rival
            node >>= 1
