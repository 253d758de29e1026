"""Token ids of whole texts, with each distinct word of a stretch of text tokenized once."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered from one stretch to the next: at most twice as many, about 50 MB.
CACHED_WORDS = 100_000
#: Marks that never join with letters when they follow them directly.
MARKS = ".,!?;:%&*$#|"


class WordTokens:
    """Ids equal to the tokenizer's own, as unsigned 32-bit numbers.

    The tokenizer must treat words between blanks independently and drop the
    blanks. Texts are split at blanks and line breaks only; whatever else a word
    holds is left to the tokenizer. A word of letters with marks behind it is taken as two parts.
    Words of letters are tokenized in one call, since their last id ends a word and
    so shows where to cut. With ``plain_markers`` the strings of special tokens inside a text are
    ordinary text; otherwise they become those tokens.
    """

    def __init__(self, path: str, plain_markers: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_markers
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts behind one another, and where each text's ids end."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        heads, tails = _parts(coded.dictionary)
        parts = pa.concat_arrays([heads, tails]).dictionary_encode()
        found = self._lookup(parts.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat, starts = np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes
        # Every word is its head's ids, then its tail's.
        pairs = parts.indices.to_numpy().reshape(2, -1).T[coded.indices.to_numpy()].ravel()
        lengths = sizes[pairs]
        ends = np.cumsum(lengths)
        ids = flat[np.repeat(starts[pairs] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        last_words = 2 * (words.offsets.to_numpy()[1:] - words.offsets[0].as_py())
        return ids, np.concatenate([[0], ends])[last_words]

    def _lookup(self, parts: list[str]) -> list[bytes]:
        """Each part's ids. Frequent parts stay remembered: those met again move on when the rest is forgotten."""
        found = list(map(self.recent.get, parts))
        missing = [i for i, ids in enumerate(found) if ids is None]
        fresh = []
        for i in missing:
            found[i] = self.older.get(parts[i])
            if found[i] is None:
                fresh.append(i)
        letters = [i for i in fresh if parts[i].isalpha() and one_word(parts[i])]
        others = [i for i in fresh if not (parts[i].isalpha() and one_word(parts[i]))]
        for some, ids in ((letters, self._letters([parts[i] for i in letters])), (others, self._each([parts[i] for i in others]))):
            for i, own in zip(some, ids, strict=True):
                found[i] = own
        if len(self.recent) + len(missing) > CACHED_WORDS:
            self.older, self.recent = self.recent, {}
        for i in missing[:CACHED_WORDS]:
            self.recent[parts[i]] = found[i]
        return found

    def _letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, from one text; one by one where an id other than a word's last ends a word."""
        if not words:
            return []
        encoded = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(encoded[0].ids, "<u4")
        cuts = np.flatnonzero(self.ends[ids]) + 1
        if len(cuts) != len(words):
            return self._each(words)
        flat, bounds = ids.tobytes(), [0, *(cuts * 4).tolist()]
        return [flat[a:b] for a, b in zip(bounds, bounds[1:])]

    def _each(self, words: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in encoded]


def one_word(letters: str) -> bool:
    """Whether letters stay letters when the tokenizer composes and lowers them."""
    return letters.isascii() or unicodedata.is_normalized("NFC", letters) and letters.lower().isalpha()


def _parts(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Words as letters and the marks behind them; any other word is whole, with nothing behind it."""
    heads = pc.utf8_rtrim(words, characters=MARKS)
    simple = pc.utf8_is_alpha(heads).to_numpy(zero_copy_only=False).copy()
    wide = np.flatnonzero(simple & (pc.binary_length(heads).to_numpy() != pc.utf8_length(heads).to_numpy()))
    simple[wide] = [word.isalpha() and one_word(word) for word in heads.take(pa.array(wide)).to_pylist()]
    tails = pc.struct_field(pc.extract_regex(words, f"(?P<tail>[{MARKS}]*)$"), "tail")
    simple = pa.array(simple)
    return pc.if_else(simple, pc.ascii_lower(heads), words), pc.if_else(simple, tails, "")
