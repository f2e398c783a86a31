"""Token-sort similarity scored in batches inside Spark tasks.

score(a, b) = 200 * LCS(a', b') / (len(a') + len(b')), where x' is x's
space-separated tokens sorted and re-joined, and LCS is the longest common
character subsequence. Spark has no LCS function and a per-row DP in SQL
higher-order functions is interpreted, so the score is computed with the
bit-parallel LCS recurrence (Allison-Dix / Hyyro) vectorised over many pairs at
once with numpy: one 64-bit word per pair, one step per character of a.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORD = 64
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def token_sort(key: str) -> str:
    return " ".join(sorted(key.split(" ")))


def _lcs_long(a: str, b: str) -> int:
    """Bit-parallel LCS with Python integers, for strings longer than one word."""
    masks: dict[str, int] = {}
    for j, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << j)
    full = (1 << len(b)) - 1
    v = full
    for ch in a:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(b) - bin(v).count("1")


def _code_points(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of `strings` as one uint32 array of code points, and each string's length."""
    lens = np.array([len(x) for x in strings], dtype=np.int64)
    flat = np.frombuffer("".join(strings).encode("utf-32-le"), dtype=np.uint32)
    return flat, lens


#: 64-bit words of a string's signatures: one of its characters, one of its pairs of neighbouring characters.
_CHARACTER_WORDS, _PAIR_WORDS = 2, 8


def _signatures(owner: np.ndarray, codes: np.ndarray, strings: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Per string, a bit for each of its codes, and how many codes found their bit taken. The second occurrence of a code counts as another code.

    The most frequent codes have different bits; the others share them.
    """
    alphabet = np.unique(codes)
    owner, code = np.divmod(np.sort(owner * len(alphabet) + np.searchsorted(alphabet, codes)), max(len(alphabet), 1))
    first = np.ones(len(code), bool)
    first[1:] = (np.diff(owner) != 0) | (np.diff(code) != 0)
    at = np.arange(len(code))
    # From the 16th occurrence on, a code finds its bit taken.
    code += len(alphabet) * np.minimum(at - np.maximum.accumulate(np.where(first, at, 0)), 15)
    counts = np.bincount(code)
    rank = np.empty(len(counts), dtype=np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    bits = np.zeros((strings, 64 * words), bool)
    bits[owner, rank[code] % (64 * words)] = True
    packed = np.packbits(bits, axis=1).view(np.uint64)
    return packed, np.bincount(owner, minlength=strings) - np.bitwise_count(packed).sum(axis=1, dtype=np.int64)


def possible_pair_blocks(left: list[str], right: list[str], threshold: int | np.ndarray, size: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs whose score can reach `threshold` (one number, or one per left string), by two upper bounds of the LCS that need no alignment.

    It is at most the number of shared characters. And with b shared pairs of neighbouring characters it is at most
    (b + la + lb + 1) / 3: each character outside the LCS breaks at most two pairs of its own string and one of the other.
    Both numbers are at most the shared bits of two signatures plus the codes of the left string that found their bit taken.
    Each left string passes only over right strings whose length allows its threshold, and over one word of their signatures.
    A block holds about `size` pairs, and all pairs of each left string in it.
    """
    flat, lens = _code_points([*left, *right])
    owner = np.repeat(np.arange(len(lens), dtype=np.int64), lens)
    inside = owner[1:] == owner[:-1]
    pairs = flat[:-1].astype(np.int64) * 0x110000 + flat[1:]
    one, one_lost = _signatures(owner, flat.astype(np.int64), len(lens), _CHARACTER_WORDS)
    two, two_lost = _signatures(owner[1:][inside], pairs[inside], len(lens), _PAIR_WORDS)
    la, lb = lens[:len(left)], lens[len(left):]
    least = np.broadcast_to(np.asarray(threshold, dtype=np.int64), len(left))
    by_length = np.argsort(lb, kind="stable")
    ordered = lb[by_length]
    other_one, other_two = one[len(left):][by_length], two[len(left):][by_length]
    # The first word has the most frequent characters; all others of the left string count as shared here.
    first = np.ascontiguousarray(other_one[:, 0])
    slack = one_lost[:len(left)] + np.bitwise_count(one[:len(left), 1:]).sum(axis=1, dtype=np.int64)

    def closer(found: list[np.ndarray], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Those of the found pairs that also pass with whole signatures."""
        i, j = np.repeat(np.array(owners, dtype=np.int64), [len(x) for x in found]), np.concatenate(found)
        total, t = la[i] + ordered[j], least[i]
        shared = sum((np.bitwise_count(one[i, w] & other_one[j, w]) for w in range(_CHARACTER_WORDS)), one_lost[i])
        keep = 200 * shared >= t * total
        i, j, total, t = i[keep], j[keep], total[keep], t[keep]
        both = sum((np.bitwise_count(two[i, w] & other_two[j, w]) for w in range(_PAIR_WORDS)), two_lost[i])
        keep = 200 * (both + total + 1) >= 3 * t * total
        return i[keep], by_length[j[keep]]

    needs: dict[tuple[int, int, int], tuple[int, int, np.ndarray]] = {}
    common, count, enough = np.empty(len(right), np.uint64), np.empty(len(right), np.uint8), np.empty(len(right), bool)
    blocks, held, found, owners, passed = [], 0, [], [], 0
    for i, kind in enumerate(zip(la.tolist(), least.tolist(), slack.tolist())):
        if kind not in needs:
            length, t, spare = kind
            fits = np.flatnonzero(200 * np.minimum(length, ordered) >= t * (length + ordered))
            lo, hi = (int(fits[0]), int(fits[-1]) + 1) if len(fits) else (0, 0)
            # No word has more than 64 bits, so 255 stands for any greater number.
            needs[kind] = lo, hi, np.clip(-(-t * (length + ordered[lo:hi]) // 200) - spare, 0, 255).astype(np.uint8)
        lo, hi, need = needs[kind]
        n = hi - lo
        np.bitwise_and(first[lo:hi], one[i, 0], out=common[:n])
        np.greater_equal(np.bitwise_count(common[:n], out=count[:n]), need, out=enough[:n])
        near = np.flatnonzero(enough[:n])
        if len(near):
            found.append(near + lo)
            owners.append(i)
            passed += len(near)
        if passed >= 200_000:
            blocks.append(closer(found, owners))
            held += len(blocks[-1][0])
            found, owners, passed = [], [], 0
            if held >= size:
                yield tuple(np.concatenate(x) for x in zip(*blocks))
                blocks, held = [], 0
    if passed:
        blocks.append(closer(found, owners))
    if blocks:
        yield tuple(np.concatenate(x) for x in zip(*blocks))


def possible_pairs(left: list[str], right: list[str], threshold: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of possible_pair_blocks."""
    blocks = [*possible_pair_blocks(left, right, threshold)] or [(np.zeros(0, np.int64),) * 2]
    return tuple(np.concatenate(x) for x in zip(*blocks))


def pair_lcs(left: list[str], right: list[str], li: np.ndarray, rj: np.ndarray, batch: int = 1 << 12) -> np.ndarray:
    """LCS length of (left[li[k]], right[rj[k]]) for every k.

    Right strings of at most 64 characters are bit vectors; each right string's
    per-character match masks are tabulated once, so a step is one gather and
    four word operations per pair. A batch is small enough for its masks to stay
    in the processor's cache, and takes as many steps as its longest left string:
    pairs in the order of their left lengths are fastest.
    """
    out = np.zeros(len(li), dtype=np.int64)
    if len(li) == 0:
        return out
    lflat, la_all = _code_points(left)
    rflat, lb_all = _code_points(right)
    alphabet = np.unique(np.concatenate([lflat, rflat]))
    pad = len(alphabet)
    lcodes = np.searchsorted(alphabet, lflat)
    rcodes = np.searchsorted(alphabet, rflat)

    # Match masks of the right strings that fit in one word.
    tab = np.zeros((len(right), pad + 1), dtype=np.uint64)
    rrow = np.repeat(np.arange(len(right), dtype=np.int64), lb_all)
    rpos = np.arange(len(rflat), dtype=np.int64) - np.repeat(np.cumsum(lb_all) - lb_all, lb_all)
    short = lb_all[rrow] <= WORD
    np.bitwise_or.at(tab, (rrow[short], rcodes[short]),
                     np.left_shift(np.uint64(1), rpos[short].astype(np.uint64)))

    # Left strings as a padded code matrix (pad = a character no right string has).
    width = max(int(la_all.max(initial=0)), 1)
    codes = np.full((len(left), width), pad, dtype=np.int64)
    lrow = np.repeat(np.arange(len(left), dtype=np.int64), la_all)
    lpos = np.arange(len(lflat), dtype=np.int64) - np.repeat(np.cumsum(la_all) - la_all, la_all)
    codes[lrow, lpos] = lcodes

    fits = lb_all[rj] <= WORD
    sel_all = np.nonzero(fits)[0]
    masks, row = tab.reshape(-1), pad + 1
    for start in range(0, len(sel_all), batch):
        sel = sel_all[start:start + batch]
        a_idx, b_idx = li[sel], rj[sel]
        steps = np.ascontiguousarray(codes[a_idx, :int(la_all[a_idx].max())].T)
        steps += b_idx * row
        v = np.full(len(sel), _ONES, dtype=np.uint64)
        m, u = np.empty_like(v), np.empty_like(v)
        for at in steps:
            np.take(masks, at, out=m, mode="clip")
            np.bitwise_and(v, m, out=u)
            np.add(v, u, out=m)
            np.subtract(v, u, out=v)
            np.bitwise_or(v, m, out=v)
        lb = lb_all[b_idx].astype(np.uint64)
        low = np.where(lb >= WORD, _ONES, (np.uint64(1) << lb) - np.uint64(1))
        out[sel] = np.bitwise_count(~v & low)
    for k in np.nonzero(~fits)[0]:
        out[k] = _lcs_long(left[li[k]], right[rj[k]])
    return out


def lcs_lengths(a_list: list[str], b_list: list[str]) -> np.ndarray:
    """LCS length of each pair (a_list[k], b_list[k])."""
    k = np.arange(len(a_list), dtype=np.int64)
    return pair_lcs(list(a_list), list(b_list), k, k)


def scores(a_sorted: list[str], b_sorted: list[str]) -> np.ndarray:
    """Token-sort scores for pairs of already token-sorted keys."""
    lcs = lcs_lengths(a_sorted, b_sorted)
    la = np.array([len(s) for s in a_sorted], dtype=np.float64)
    lb = np.array([len(s) for s in b_sorted], dtype=np.float64)
    return 200.0 * lcs / np.maximum(la + lb, 1.0)


def lcs_dp(a: str, b: str) -> int:
    """Plain dynamic-programming LCS, the slow brute-force form used to check the fast one."""
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, bc in enumerate(b):
            cur.append(prev[j] + 1 if ch == bc else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]
