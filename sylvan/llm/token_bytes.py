"""Token ids of whole texts for vocabularies that drop white space.

With such a vocabulary a word gets the same ids wherever it stands, so each distinct word
is encoded once per Python worker and texts are put together from the results. That is
several times faster than encoding each text and gives the same ids.
"""

from __future__ import annotations

import itertools
import os
import string
import unicodedata
from collections.abc import Iterable

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from sylvan.llm.words import in_blocks, remembered

WORD_VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a worker remembers before it starts anew (about 200 bytes each). Frequent words are
#: then encoded again.
REMEMBERED_WORDS = 1_000_000
SIGNS = string.punctuation.encode()


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed(ids: list[int]) -> bytes:
    """Ids as unsigned little-endian 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()


def is_one_pre_token(word: str) -> bool:
    """True if ``word`` is all letters, also after the vocabulary has normalised it.

    Some letters come apart into a letter and a mark, and the mark joins the signs after it.
    """
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


def is_normalised(word: bytes) -> bool:
    """True if the vocabulary's normaliser leaves a word of letters as it is."""
    return word.islower() if word.isascii() else unicodedata.normalize("NFC", text := word.decode()).lower() == text


class WordTokenizer:
    """Encodes texts to packed ids, remembering the ids of words."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        # For normalised words of letters, white space alone tells the pre-tokens.
        self.letters = Tokenizer(self.library.model)
        self.letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.library.get_vocab()
        self.closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Packed ids of every text, without special tokens added; null counts as empty."""
        out = []
        for block in in_blocks(texts):
            # Special tokens are matched before the vocabulary lower-cases a text.
            split = [(t if b"<|" in t else t.lower()).split() for t in ((texts[i] or b"") for i in block)]
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            self._learn(list(set().union(*split).difference(self.known)))
            out += [b"".join(map(self.known.__getitem__, words)) for words in split]
        return out

    def _learn(self, words: list[bytes]) -> None:
        # Signs after a word are one pre-token of their own.
        stems = [w.rstrip(SIGNS) for w in words]
        letters = [s.isalpha() or not s.isascii() and is_one_pre_token(s.decode()) for s in stems]
        new = list(set(itertools.compress(stems, letters)).difference(self.known))
        settled = list(map(is_normalised, new))
        for part, encoder in ((settled, self.letters), ([not x for x in settled], self.library)):
            chosen = list(itertools.compress(new, part))
            self.known.update(zip(chosen, self._letters(chosen, encoder)))
        tails = {w[len(s):] for w, s in zip(words, stems)}
        tail_ids = dict(zip(tails, self._each(map(bytes.decode, tails))))
        for word, stem, is_plain in zip(words, stems, letters):
            if not is_plain:
                self.known[word] = self._each([word.decode()])[0]
            elif len(stem) < len(word):
                self.known[word] = self.known[stem] + tail_ids[word[len(stem):]]

    def _each(self, texts: Iterable[str]) -> list[bytes]:
        return [packed(self.library.encode(t, add_special_tokens=False).ids) for t in texts]

    def _letters(self, stems: list[bytes], encoder: Tokenizer) -> list[bytes]:
        """Ids of words made of letters, encoded as one text and cut at the ends of words."""
        if not stems:
            return []
        # The fast variant leaves out the places of tokens in the text, half of the work.
        encoded, = encoder.encode_batch_fast([b" ".join(stems).decode()], add_special_tokens=False)
        ids = np.asarray(encoded.ids, "<u4")
        ends = np.flatnonzero(self.closes_word[ids]) + 1
        if len(ends) != len(stems):  # a letter that lower-casing takes apart
            return self._each(map(bytes.decode, stems))
        data, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file; it keeps its words from task to task."""
    return remembered(f"word tokenizer {path}", lambda: WordTokenizer(path))
