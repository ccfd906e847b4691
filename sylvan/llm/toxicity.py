"""Toxic spans by a linear-chain conditional random field.

Labels are known for documents only, so tokens are labelled first: words, or beginnings of
words, that labelled texts hold far more often where they are toxic. The field then learns
from these token labels how much each word form counts and how toxic words follow each other.
Its forward-backward marginals give the toxic spans and, summed up, the document's score.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.tables import in_training_part, read_table
from sylvan.llm.words import column_bytes, in_blocks, remembered

#: Labelled documents that the model learns from, at most: toxic ones and others.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1_000, 2_000
#: Words in one chain; longer texts are several chains side by side.
CHAIN = 64
#: Numbers that word forms are hashed to.
FORMS = 1 << 18
#: A word counts as itself and by its first three to six letters.
BEGINNINGS = (3, 4, 5, 6)
#: Words whose weight a task remembers before it starts anew.
REMEMBERED_WORDS = 400_000
EDGES = b"".join(bytes([c]) for c in range(128) if not chr(c).isalpha())


def word_forms(word: bytes) -> list[int]:
    """Hashed forms of a lower-case word without the signs around it; 0 fills the list."""
    text = word.strip(EDGES).decode()
    forms = [f"={text}", *(text[:n] for n in BEGINNINGS if len(text) > n)] if text else []
    return [xxhash.xxh3_64_intdigest(f) % (FORMS - 1) + 1 for f in forms] + [0] * (1 + len(BEGINNINGS) - len(forms))


def marginals(odds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over rows of chains: P(toxic) per word, and both passes' ratios.

    ``odds`` holds how much more a word fits a toxic span, ``moves[a, b]`` how well label b
    follows a. With two labels, each pass is a recursion on the ratio of its two values.
    """
    before, after = np.empty_like(odds), np.ones_like(odds)
    before[:, 0] = odds[:, 0] * moves[0, 1] / moves[0, 0]
    for t in range(1, odds.shape[1]):
        last = before[:, t - 1]
        before[:, t] = odds[:, t] * (moves[0, 1] + moves[1, 1] * last) / (moves[0, 0] + moves[1, 0] * last)
    for t in range(odds.shape[1] - 2, -1, -1):
        following = odds[:, t + 1] * after[:, t + 1]
        after[:, t] = (moves[1, 0] + moves[1, 1] * following) / (moves[0, 0] + moves[0, 1] * following)
    joint = before * after
    return joint / (1 + joint), before, after


def in_chains(values: np.ndarray, lengths: np.ndarray, fill: float) -> tuple[np.ndarray, np.ndarray]:
    """Texts' values laid out in rows of ``CHAIN`` words, and each value's place in them."""
    rows = -(-lengths // CHAIN)
    first = (np.cumsum(rows) - rows) * CHAIN
    places = np.arange(len(values)) + np.repeat(first - (np.cumsum(lengths) - lengths), lengths)
    laid = np.full(int(rows.sum()) * CHAIN, fill, values.dtype)
    laid[places] = values
    return laid.reshape(-1, CHAIN), places


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # per form; form 0 holds what every word counts
    moves: np.ndarray    # log fit of label b after label a
    scale: np.ndarray    # how the document measures count

    def word_weight(self, word: bytes) -> float:
        return float(self.weights[0] + self.weights[[f for f in word_forms(word) if f]].sum())

    def words(self, weights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """P(toxic) of every word of texts with so many words each."""
        laid, places = in_chains(np.exp(np.clip(weights, -30, 30)), lengths, 1e-12)
        return marginals(laid, np.exp(self.moves))[0].ravel()[places]

    def scores(self, toxic: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-document_measures(toxic, lengths) @ self.scale))


def document_measures(toxic: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per text: one, its most toxic word's probability, and the logs of all words' sum and share."""
    # A common word that is a little suspicious doesn't add up, however often it is repeated.
    padded, starts = np.r_[np.where(toxic > 0.5, toxic, 0.0), 0.0], np.cumsum(lengths) - lengths
    strongest = np.where(lengths > 0, np.maximum.reduceat(np.r_[toxic, 0.0], starts), 0) if len(lengths) else np.empty(0)
    total = np.where(lengths > 0, np.add.reduceat(padded, starts), 0) if len(lengths) else np.empty(0)
    return np.column_stack([np.ones(len(lengths)), strongest, np.log1p(total), np.log((total + 0.05) / (lengths + 20))])


def toxic_forms(forms: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """True for forms that occur in toxic texts far more than chance would put them there.

    Each different word of a text counts once for its forms. A form is taken if at least three
    toxic texts hold it, and its words being in toxic texts by chance is less likely than one in
    10,000. Longer texts hold more words, so chance is the share of words in toxic texts.
    """
    text, form = np.repeat(owner, forms.shape[1]), forms.ravel()
    held = np.unique(np.column_stack([text, form])[toxic[text]], axis=0)
    texts = np.bincount(held[:, 1], minlength=FORMS)
    bad = np.bincount(form[toxic[text]], minlength=FORMS).astype(float)
    both = np.bincount(form, minlength=FORMS).astype(float)
    chance = min(max(toxic[owner].mean(), 1e-6), 0.9)
    share = np.clip(bad / np.maximum(both, 1), 1e-9, 1 - 1e-9)
    surprise = bad * np.log(share / chance) + (both - bad) * np.log((1 - share) / (1 - chance))
    return (np.arange(FORMS) > 0) & (texts >= 3) & (share > 0.8) & (surprise > np.log(1e4))


def fit_tagger(texts: list[bytes], toxic: np.ndarray, toxic_share: float, rounds: int = 12, rate: float = 0.3) -> ToxicityModel:
    """Label the words of labelled texts, then fit the field by gradient steps on its likelihood.

    ``toxic_share`` is the share of toxic texts where scores are wanted; it may differ from the sample's.
    """
    split = [t.lower().split() for t in texts]
    lengths = np.array([len(s) for s in split], np.int64)
    known = {w: i for i, w in enumerate(set().union(*split))} if split else {}
    if not known or not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(FORMS), np.zeros((2, 2)), np.array([np.log((toxic_share + 0.01) / (1.01 - toxic_share)), 0, 0, 0]))
    forms = np.array([word_forms(w) for w in known], np.int64)
    words = np.fromiter((known[w] for s in split for w in s), np.int64, int(lengths.sum()))
    owner = np.repeat(np.arange(len(texts)), lengths)
    pairs = np.unique(np.column_stack([owner, words]), axis=0)
    chosen = toxic_forms(forms[pairs[:, 1]], pairs[:, 0], toxic)
    labels = chosen[forms].any(axis=1)[words] & toxic[owner]

    word_rows, _ = in_chains(words, lengths, -1)
    label_rows, _ = in_chains(labels.astype(np.int64), lengths, 0)
    real = word_rows >= 0
    weights, moves = np.zeros(FORMS), np.zeros((2, 2))
    weights[0] = np.log((labels.sum() + 1) / len(labels))
    seen_weights, seen_moves = np.full(FORMS, 1e-2), np.full((2, 2), 1e-2)
    order = np.random.default_rng(5).permutation(len(word_rows))
    for _ in range(rounds):
        for at in range(0, len(order), 2000):
            batch = order[at:at + 2000]
            rows, truth, here = word_rows[batch], label_rows[batch], real[batch]
            each = weights[0] + np.where(forms > 0, weights[forms], 0).sum(axis=1)
            odds = np.where(here, np.exp(np.clip(each[rows], -30, 30)), 1e-12)
            fit = np.exp(moves)
            belief, before, after = marginals(odds, fit)
            off = np.bincount(rows[here], (truth - belief)[here], minlength=len(forms))
            slope = np.bincount(forms.ravel(), np.repeat(off, forms.shape[1]), minlength=FORMS)
            slope[0] = off.sum()
            slope -= 0.02 * weights
            follow = odds[:, 1:] * after[:, 1:]
            joint = np.stack([np.full_like(follow, fit[0, 0]), fit[0, 1] * follow, fit[1, 0] * before[:, :-1], fit[1, 1] * before[:, :-1] * follow])
            expected = (joint / joint.sum(axis=0) * here[:, 1:]).sum(axis=(1, 2)).reshape(2, 2)
            actual = np.bincount((2 * truth[:, :-1] + truth[:, 1:])[here[:, 1:]], minlength=4).reshape(2, 2)
            step = actual - expected - 0.1 * moves
            seen_weights += slope ** 2
            seen_moves += step ** 2
            weights += rate * slope / np.sqrt(seen_weights)
            moves += rate * step / np.sqrt(seen_moves)

    model = ToxicityModel(weights, moves, np.zeros(4))
    each = weights[0] + np.where(forms > 0, weights[forms], 0).sum(axis=1)
    measures = document_measures(model.words(each[words], lengths), lengths)
    return ToxicityModel(weights, moves, fit_scale(measures, toxic, np.where(toxic, toxic_share / toxic.mean(), (1 - toxic_share) / (1 - toxic.mean()))))


def fit_scale(measures: np.ndarray, toxic: np.ndarray, weights: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Logistic regression of the labels on the document measures, by Newton steps that only descend."""
    def loss(scale: np.ndarray) -> float:
        fit = measures @ scale
        return float((weights * (np.logaddexp(0, fit) - toxic * fit)).sum() + ridge / 2 * scale @ scale)

    scale, size = np.zeros(measures.shape[1]), 1.0
    while size > 1e-9:
        guess = 1 / (1 + np.exp(-measures @ scale))
        bend = (measures * (weights * guess * (1 - guess))[:, None]).T @ measures + ridge * np.eye(len(scale))
        step = np.linalg.solve(bend, measures.T @ (weights * (toxic - guess)) - ridge * scale)
        size = float(np.abs(step).max())
        while size > 1e-9 and loss(scale + step) > loss(scale):
            step, size = step / 2, size / 2
        scale = scale + step
    return scale


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a fixed-size sample of labelled documents, drawn by a hash of the doc_id.

    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1; null rows are left out). At most
    ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE`` other documents are read to the driver. Labels of
    held-out documents are never read.
    """
    labels = labels.where(in_training_part())

    def drawn(value: int, most: int) -> DataFrame:
        return (labels.where(F.col("toxic") == value).where("doc_id is not null").select("doc_id", "toxic")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    sample = drawn(1, TOXIC_SAMPLE).union(drawn(0, CLEAN_SAMPLE)).select(F.col("doc_id").alias("_id"), "toxic")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "toxic").toPandas()
    texts = texts.sort_values(["doc_id", "toxic"]).drop_duplicates("text")  # copies would count their words again
    share = labels.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0] or 0.0
    return fit_tagger([(t or "").encode() for t in texts.text], texts.toxic.to_numpy(bool), share)


def spans_of(text: bytes, toxic: np.ndarray) -> list[dict]:
    """Runs of words more likely toxic than not, as character offsets [start, end)."""
    runs, last = [], -2
    hits = set(np.flatnonzero(toxic > 0.5).tolist())
    for i, word in enumerate(re.finditer(rb"[^\x20\x09-\x0D]+", text) if hits else ()):
        if i in hits:
            if i == last + 1:
                runs[-1][1] = word.end()
            else:
                runs.append([word.start(), word.end()])
            last = i
    spans, chars, at = [], 0, 0
    for start, end in runs:
        start_char = chars + len(text[at:start].decode())
        chars, at = start_char + len(text[start:end].decode()), end
        spans.append({"start": start_char, "end": chars})
    return spans


def score_texts(texts: list[bytes | None], model: ToxicityModel, known: dict[bytes, float]) -> tuple[list[float], list[list[dict]]]:
    """Score and toxic spans of each text; ``known`` remembers the model's weights of words."""
    scores, spans = [], []
    for block in in_blocks(texts, 2 << 20):
        split = [(texts[i] or b"").lower().split() for i in block]
        lengths = np.array([len(s) for s in split], np.int64)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        known.update((w, model.word_weight(w)) for w in set().union(*split).difference(known))
        weights = np.fromiter((known[w] for s in split for w in s), float, int(lengths.sum()))
        toxic = model.words(weights, lengths)
        scores += model.scores(toxic, lengths).tolist()
        spans += [spans_of(texts[i] or b"", own) for i, own in zip(block, np.split(toxic, np.cumsum(lengths)[:-1]))]
    return scores, spans


def score_toxicity(docs: DataFrame, model: ToxicityModel, limit: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1), predicted (1 from ``limit`` on) and the toxic spans of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts get
    the score of a text without toxic words. Every row gives one row.
    """
    run = uuid.uuid4().hex  # weights of words hold for this model only

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = remembered(f"toxicity {run}", dict)
        span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            scores, spans = score_texts(column_bytes(batch, "text"), model, known)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(spans, span_type)],
                                             names=["doc_id", "score", "spans"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(score, "doc_id long, score double, spans array<struct<start: int, end: int>>")
            .select("doc_id", "score", (F.col("score") >= limit).cast("int").alias("predicted"), "spans"))


def without_toxic_texts(docs: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """``docs`` without the texts that the model finds toxic, all columns as they were.

    Each row is judged by its own text, whatever its doc_id. Null and empty texts stay.
    """
    model = learn_toxicity(docs.where(in_training_part()), labels)
    run = uuid.uuid4().hex

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = remembered(f"toxicity {run}", dict)
        for batch in batches:
            scores, _ = score_texts(column_bytes(batch, "text"), model, known)
            yield batch.filter(pa.array([s < limit for s in scores], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text in ``documents``, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs.where(in_training_part()), read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", (~in_training_part()).alias("held_out"), "score", "predicted", "spans")
