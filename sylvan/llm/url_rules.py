"""Allow and block rules for URLs, matched by one bit-parallel automaton.

A rule such as ``example.com/en/`` becomes the glob ``*.example.com/en/**`` over a dot, the
host and the path. ``*`` stands for any run without a slash, ``**`` for any run. The symbols of
all globs are laid out as bits over as many 64-bit words as they need. Reading a character
shifts the bits of all rules at once, for all URLs of a batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``place`` is a host and the start of a path, ``verdict`` is allow or block."""
    place: str
    verdict: str

    @property
    def glob(self) -> str:
        return f"*.{self.place}**"


RULES = (
    UrlRule("com/", "allow"),
    UrlRule("example.com/en/", "block"),
    UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"),
    UrlRule("net/fr/", "block"),
)


class GlobAutomaton:
    """Runs all globs over many byte strings at the same time."""

    def __init__(self, globs: list[str]):
        parts = [re.findall(rb"\*\*|\*|[^*]", g.encode(), re.DOTALL) for g in globs]
        states = sum(1 + sum(p[:1] != b"*" for p in own) for own in parts)
        words = -(-states // 64)
        self.start = np.zeros(words, np.uint64)
        self.moves = np.zeros((256, words), np.uint64)
        self.stays = np.zeros((256, words), np.uint64)
        self.ends: list[tuple[int, np.uint64]] = []
        state = -1
        for own in parts:
            state += 1
            self.start[state // 64] |= self._bit(state)
            for part in own:
                if part[:1] != b"*":
                    state += 1
                    self.moves[part[0], state // 64] |= self._bit(state)
                else:
                    passes = [c for c in range(256) if part == b"**" or c != ord("/")]
                    self.stays[passes, state // 64] |= self._bit(state)
            self.ends.append((state // 64, self._bit(state)))

    @staticmethod
    def _bit(state: int) -> np.uint64:
        return np.uint64(1 << state % 64)

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row per text and a column per glob, true where the glob fits the whole text."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        flat, lengths = np.frombuffer(b"".join(texts), np.uint8), lengths[order]
        live = np.tile(self.start, (len(texts), 1))
        going = len(texts)
        for at in range(lengths[0] if len(texts) else 0):
            while lengths[going - 1] <= at:
                going -= 1
            now, read = live[:going], flat[starts[:going] + at]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            live[:going] = shifted & self.moves[read] | now & self.stays[read]
        found = np.zeros((len(texts), len(self.ends)), bool)
        for column, (word, bit) in enumerate(self.ends):
            found[order, column] = live[:, word] & bit != 0
        return found


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, default: str = "allow") -> DataFrame:
    """Host, path, the longest rule that fits, and its verdict, or ``default`` without a rule.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. The host goes from the
    first ``://`` to the next slash, question mark or hash, with A-Z in lower case. The path
    goes on to the question mark or hash. A null URL or one without ``://`` has neither and
    fits no rule. A rule fits its host and all subdomains where the path starts with its own.
    Of rules of equal length the first one counts. Every row gives one row.
    """
    longest = sorted(range(len(rules)), key=lambda i: (len(rules[i].place), -i))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton([r.glob for r in rules])
        for batch in batches:
            hosts, paths = (batch.column(c).cast(pa.binary()).to_pylist() for c in ("host", "path"))
            found = automaton.matches([b"." + h + p for h, p in zip(hosts, paths)])
            best = np.full(len(hosts), -1)
            for i in longest:
                best[found[:, i]] = i
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array([rules[i].place if i >= 0 else None for i in best], pa.string()),
                pa.array([rules[i].verdict if i >= 0 else default for i in best], pa.string()),
            ], names=["page_id", "host", "path", "rule", "verdict"])

    def part(group: int):
        return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return pages.select(F.col("page_id").cast("long"), F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path")).mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
