"""Token ids of whole texts, with the ids of each distinct word computed once per worker.

The tokenizer never joins characters across white space, so the ids of a text
are those of its blank-separated pieces in order. Most pieces of a corpus are
repeats; a dictionary lookup replaces their merges. New words of letters skip
the tokenizer's normalising and splitting, which leave them as they are.
"""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

CACHE_WORDS = 400_000
# A run of these after a letter is a token of its own; an apostrophe may belong to the letters.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
WORDS_AT_ONCE = 20_000


def _byte_letters() -> dict[int, int]:
    """The letter by which a byte-level vocabulary writes each byte: printable ones as they are, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)} | {32: 32}


class WordTokenizer:
    """Encodes texts to unsigned 32-bit ids, equal to the tokenizer's own for the whole text.

    Special tokens written out in a text become their id, as the tokenizer does by
    default, unless ``plain`` asks to read them as ordinary characters.
    """

    def __init__(self, path: str, plain: bool = False):
        self.tokenizer, self.merger = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merger.normalizer, self.merger.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        self.known: dict[bytes, bytes] = {}
        self.letters = _byte_letters()
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        sample = ["words", "naïve", "größer", "дом"]
        if self._merged(" ".join(sample)) != self.tokenizer.encode(" ".join(sample), add_special_tokens=False).ids:
            raise ValueError(f"{path} doesn't hold a byte-level tokenizer of single words")

    def _merged(self, line: str) -> list[int]:
        return self.merger.encode(line.encode().decode("latin-1").translate(self.letters), add_special_tokens=False).ids

    def _add_letters(self, words: list[bytes]) -> None:
        """Add words of lower-case letters: each is merged by itself and its last token marks the end of a word."""
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at : at + WORDS_AT_ONCE]
            lines = [b" ".join(part[i : i + 100]).decode("latin-1") for i in range(0, len(part), 100)]
            lines = [line if line.isascii() else line.translate(self.letters) for line in lines]
            ids = np.array(list(chain.from_iterable(e.ids for e in self.merger.encode_batch_fast(lines, add_special_tokens=False))), "<u4")
            ends = ((np.flatnonzero(self.closing[ids]) + 1) * 4).tolist()
            if len(ends) != len(part):
                raise ValueError("the tokenizer splits words of letters; it can't be used word by word")
            data = ids.tobytes()
            self.known.update(zip(part, map(data.__getitem__, map(slice, [0, *ends], ends))))

    def _add_others(self, words: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(words, encoded))

    def _learn(self, words: set[bytes]) -> None:
        """Add the ids of new words; marks after a word of letters or digits are looked up by themselves."""
        letters = set(filter(bytes.isalpha, words))
        others, marked = set(), []
        for w in words.difference(letters):
            body = w.rstrip(MARKS)
            by_letters = body.isalpha() or _are_letters(body)
            if len(body) < len(w) and (by_letters or body.isalnum()):
                marked.append((w, body, marks := w[len(body) :]))
                others.add(marks)
            (letters if by_letters else others).add(body if by_letters or body.isalnum() else w)
        self._add_letters(list(letters.difference(self.known)))
        self._add_others(list(others.difference(self.known)))
        ids = self.known
        ids.update([(w, ids[body] + ids[marks]) for w, body, marks in marked])

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text, a null as the empty text."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        # Only ASCII letters are lowered here, which the tokenizer would do anyway.
        lowered = pc.ascii_lower(texts)
        special = np.zeros(len(texts), bool)
        for token in self.special:
            special |= pc.match_substring(lowered, token).to_numpy(zero_copy_only=False)
        split = pc.ascii_split_whitespace(pc.if_else(pa.array(special), "", lowered) if special.any() else lowered)
        words = split.flatten().dictionary_encode()
        # One text split at blanks is far faster to turn into Python words than an array of them.
        distinct = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words.dictionary)], pa.int32()), words.dictionary), " ")[0].as_py().encode().split(b" ")
        if len(self.known) > CACHE_WORDS:
            # Words seen early are mostly the frequent ones: they stay.
            self.known = dict(islice(self.known.items(), CACHE_WORDS // 2))
        self._learn(set(distinct).difference(self.known))
        ids_of = list(map(self.known.__getitem__, distinct))
        sizes = np.fromiter(map(len, ids_of), np.int64, len(ids_of)) // 4
        flat, first, word = np.frombuffer(b"".join(ids_of), "<u4"), np.cumsum(sizes) - sizes, words.indices.to_numpy()
        ends = np.cumsum(np.concatenate([[0], sizes[word]]))
        data = flat[np.repeat(first[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])].tobytes()
        cuts = (4 * ends[split.offsets.to_numpy()]).tolist()
        found = [data[a:b] for a, b in zip(cuts, cuts[1:])]
        for k in np.flatnonzero(special):
            found[k] = np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
        return found


def _are_letters(word: bytes) -> bool:
    """Whether normalising and splitting leave a word with letters beyond ASCII as it is."""
    if word.isascii():
        return False
    text = word.decode()
    return text.isalpha() and text.lower() == text and unicodedata.is_normalized("NFC", text)


@cache
def tokenizer_at(path: str, plain: bool = False) -> WordTokenizer:
    """The tokenizer of this file, opened once per worker process."""
    return WordTokenizer(path, plain)
