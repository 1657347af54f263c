"""Token ids of texts whose words are encoded independently of each other."""

from __future__ import annotations

from collections.abc import Callable

MOST_WORDS = 700_000


class WordCodes:
    """Encodes each different word once and joins the results.

    ``encode`` turns a list of words into one bytes object per word.  The first ``most``
    different words are remembered, which soon are all the common ones; others are
    encoded again for each call.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = MOST_WORDS):
        self.encode, self.most = encode, most
        self.known: dict[str, bytes] = {}

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """The joined codes of each text's words."""
        new = sorted(set().union(*texts) - self.known.keys())
        full = len(self.known) + len(new) > self.most
        if new:
            self.known.update(zip(new, self.encode(new), strict=True))
        get = self.known.__getitem__
        codes = [b"".join(map(get, words)) for words in texts]
        if full:
            for word in new:
                del self.known[word]
        return codes
