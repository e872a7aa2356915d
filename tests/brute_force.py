"""Brute-force reference implementations of the distributed operators."""

from collections.abc import Sequence


def are_one_edit_apart(a: str, b: str) -> bool:
    if len(a) != len(b):
        shorter, longer = sorted((a, b), key=len)
        return len(longer) == len(shorter) + 1 and any(
            longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
        )
    mismatches = [i for i in range(len(a)) if a[i] != b[i]]
    if len(mismatches) == 2:
        first, second = mismatches
        return second == first + 1 and (a[first], a[second]) == (b[second], b[first])
    return len(mismatches) == 1


def subsequences(items: Sequence, max_length: int) -> set[tuple]:
    result = {()}
    for item in items:
        result |= {(*prefix, item) for prefix in result if len(prefix) < max_length}
    return result - {()}
