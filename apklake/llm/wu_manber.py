"""Wu-Manber multi-pattern search ("A fast algorithm for multi-pattern searching"), using words as symbols."""

from collections.abc import Iterable, Iterator

Words = tuple[bytes, ...]


class WuManber:
    """Find all occurrences of many word sequences while inspecting only a fraction of the text's positions.

    A window as wide as the shortest pattern slides over the text. The block of words at its end is looked up in a
    shift table, which gives how far the window can advance without missing a match. When the shift is zero, that block
    and the window's first word select a bucket of candidate patterns, which are verified against the text.
    """

    def __init__(self, patterns: list[Words]):
        self._width = window_size = min(map(len, patterns))
        self._block = block_size = min(3, (window_size + 2) // 3)
        self._shifts: dict[Words, int] = {}
        self._buckets: dict[tuple[Words, bytes], list[Words]] = {}
        for pattern in patterns:
            for end in range(block_size, window_size + 1):
                block = pattern[end - block_size : end]
                self._shifts[block] = min(
                    window_size - end, self._shifts.get(block, window_size)
                )
            self._buckets.setdefault(
                (pattern[window_size - block_size : window_size], pattern[0]), []
            ).append(pattern)

    def occurrences(self, words: Words) -> Iterator[tuple[int, Words]]:
        """Yield ``(start, pattern)`` for every match, including overlapping matches."""
        window_size = self._width
        block_size = self._block
        get_shift = self._shifts.get
        end = window_size
        max_shift = window_size - block_size + 1
        while end <= len(words):
            suffix = words[end - block_size : end]
            shift = get_shift(suffix, max_shift)
            if not shift:
                start = end - window_size
                for pattern in self._buckets.get((suffix, words[start]), ()):
                    if words[start : start + len(pattern)] == pattern:
                        yield start, pattern
            end += shift or 1


def build_searchers_by_length(patterns: Iterable[Words]) -> list[WuManber]:
    """Build one searcher per power-of-two length range, so a few short patterns do not limit the shifts of the rest."""
    length_groups: dict[int, list[Words]] = {}
    for pattern in patterns:
        length_groups.setdefault(len(pattern).bit_length(), []).append(pattern)
    return [WuManber(group) for group in length_groups.values()]
