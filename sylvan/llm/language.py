"""Language of texts by error-correcting output codes.

Each language has a codeword. One binary classifier per bit weighs a text's letter triples,
and the language whose codeword fits the bits best, by loss, is chosen. A few wrong bits don't
change the result; two codewords that fit alike flag the text as ambiguous.

Learning only adds up the triples of all texts per language, so it is one distributed pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.tables import in_training_part, read_table
from sylvan.llm.words import in_blocks

#: Letter triples are hashed to so many numbers.
TRIPLES = 32_768
#: ASCII characters that aren't letters count as spaces.
LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))
UNKNOWN = "und"


def letters_of(text: str | None) -> bytes:
    """Lower-case letters with single spaces around words; empty if the text has no letter."""
    if not text:
        return b""
    words = b" ".join(text.lower().encode().translate(LETTERS).split())
    if not words or words.isascii() or any(map(str.isalpha, text)):
        return b" " + words + b" " if words else b""
    return b""


def triples_of(letters: bytes) -> np.ndarray:
    x = np.frombuffer(letters, np.uint8).astype(np.uint32)
    return (x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(17)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language: every split for up to five, else well-spread random splits."""
    if languages <= 5:
        splits = np.arange(1, max(2, 2 ** (languages - 1)))
        return np.array([[1 - 2 * (int(s) >> k & 1) for s in splits] for k in range(languages)])
    draw, best, spread = np.random.default_rng(3), None, -1
    for _ in range(50):
        code = draw.choice([-1, 1], (languages, int(np.ceil(10 * np.log2(languages)))))
        apart = (code.shape[1] - code @ code.T)[~np.eye(languages, dtype=bool)].min()
        if apart > spread and (np.abs(code.sum(axis=0)) < languages).all():
            best, spread = code, apart
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray     # languages x bits
    weights: np.ndarray  # triples x bits
    trust: np.ndarray    # bits: how surely a bit tells its two sides apart

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Rows of margins to rows of losses, one per language."""
        fit = margins[:, None, :] * self.code[None]
        return (np.logaddexp(0, -4 * fit) * self.trust).sum(axis=2)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Fit the classifiers on all rows of ``docs`` that have a ``lang`` and a letter.

    What reaches the driver is one count per language and triple.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(TRIPLES, np.int64))
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                texts[lang].append(letters_of(text))
            for lang, own in texts.items():
                for block in in_blocks(own):
                    if len(joined := b"".join(own[i] for i in block)) > 2:
                        counts[lang] += np.bincount(triples_of(joined), minlength=TRIPLES)
        for lang, own in counts.items():
            held = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held), pa.string()), pa.array(held), pa.array(own[held])],
                                             names=["lang", "triple", "n"])

    rows = (docs.where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(count, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows.lang.unique())
    counts = np.zeros((len(languages), TRIPLES))
    counts[np.searchsorted(languages, rows.lang), rows.triple.to_numpy(np.int64)] = rows.n
    code = codewords(len(languages)) if languages else np.ones((0, 1))
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((TRIPLES, code.shape[1]), np.float32), np.ones(code.shape[1]))
    sides = [np.array([shares[code[:, b] == side].mean(axis=0) for b in range(code.shape[1])]) for side in (1, -1)]
    weights = np.log(sides[0] / sides[1]).T
    # A language's mean margin: bits are brought to one scale and trusted by their weakest language.
    means = shares @ weights * code
    scale = means.mean(axis=0)
    return LanguageModel(languages, code, (weights / scale).astype(np.float32), np.maximum(means.min(axis=0) / scale, 0.01))


def predict_languages(docs: DataFrame, model: LanguageModel, clear: float = 0.2) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ambiguous for every whole text of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text, one without
    a letter, or any text when no language was learned is ``und`` with score 0. The score is how
    much the runner-up loses more than the best language; below ``clear`` a text is ambiguous.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = model.code.shape[1]
        for batch in batches:
            texts = [letters_of(t) for t in batch.column("text").to_pylist()]
            found = []
            for block in in_blocks(texts, (8 << 20) // (bits + 1)):
                margins = np.zeros((len(block), bits))
                for k, i in enumerate(block):
                    if texts[i]:
                        triples = triples_of(texts[i])
                        for at in range(0, len(triples), 1 << 18):
                            margins[k] += model.weights[triples[at:at + (1 << 18)]].sum(axis=0, dtype=np.float64)
                        margins[k] /= len(triples)
                losses = model.losses(margins)
                for i, loss in zip(block, losses):
                    if not texts[i] or not len(loss):
                        found.append((UNKNOWN, 0.0))
                    else:
                        best, *others = np.sort(loss)[:2]
                        found.append((model.languages[int(loss.argmin())], float(1 - best / others[0]) if others else 1.0))
            names, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
            .withColumn("ambiguous", F.col("score") < clear))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text in ``documents``, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.where(in_training_part()))
    return predict_languages(docs, model).select("doc_id", (~in_training_part()).alias("held_out"), "lang_pred", "score", "ambiguous")
