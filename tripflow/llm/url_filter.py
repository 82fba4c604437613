"""Allow or block pages by URL.

Explicit rules take precedence. Other URLs are segmented into words (``cheappillsonline`` becomes
three), and multinomial naive Bayes scores the host and path tokens. Spark computes the vocabulary
and class frequencies over all pages; both models are capped at a fixed size and broadcast, so
classification needs no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.filesystem import create_scratch_folder
from tripflow.llm.cluster import collect_top_rows, checkpoint_to_folder, share
from tripflow.llm.columns import make_struct, with_struct_fields, words
from tripflow.llm.segmentation import MAX_WORD_LENGTH, Segmenter
from tripflow.llm.web import url_host, url_path, extract_visible_text

# Keywords for gambling, adult, pharma, spam and tracking sites, used in place of labelled data.
SEED_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "gambling",
    "jackpot",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "spam",
    "scam",
    "phishing",
    "malware",
    "warez",
    "ads",
    "adserver",
)

_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, on paths prefixed by ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


class RuleSet:
    def __init__(self, rules: Iterable[Rule]):
        self.by_host: dict[str, list[Rule]] = {}
        for rule in rules:
            self.by_host.setdefault(rule.host.lower(), []).append(rule)
        self.most_labels = max(
            (host.count(".") + 1 for host in self.by_host), default=0
        )

    def longest_fit(self, host: str, path: str) -> Rule | None:
        """Return the longest matching rule. Ties go to the longer host, then to block rules."""
        labels = host.rsplit(".", self.most_labels)
        matches = [
            rule
            for start in range(len(labels))
            for rule in self.by_host.get(".".join(labels[start:]), ())
            if path.startswith(rule.path)
        ]
        return max(
            matches,
            key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
            default=None,
        )


@dataclass(frozen=True)
class UrlClassifier:
    """Naive Bayes model of unwanted URLs. ``prior`` and token ``weights`` sum to the log-odds."""

    segmenter: Segmenter
    prior: float
    weights: dict[str, float]

    def score(self, tokens: list[str]) -> float:
        log_odds = self.prior + sum(self.weights.get(token, 0.0) for token in tokens)
        return (1 + math.tanh(log_odds / 2)) / 2


def filter_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding its ``host`` and ``path``, the longest matching ``rule`` (or
    null), the ``verdict``, and the classifier's ``score`` and input ``tokens``.

    If no rule matches, a URL is blocked when its score is strictly above ``threshold``. A null
    URL, or one without ``://``, has an empty host and path and is scored on the prior alone. Each
    row's result depends only on its URL.
    """
    broadcast = share(pages.sparkSession, (classifier, RuleSet(rules)))
    result_type = pa.struct(
        {
            "rule": pa.string(),
            "verdict": pa.string(),
            "score": pa.float64(),
            "tokens": pa.list_(pa.string()),
        }
    )

    @F.arrow_udf("rule string, verdict string, score double, tokens array<string>")
    def classify(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        model, rule_set = broadcast.value
        results = []
        for host, path, tokens in _tokenize_urls(model.segmenter, hosts, paths):
            rule = rule_set.longest_fit(host, path)
            score = model.score(tokens)
            verdict = (
                rule.verdict if rule else "block" if score > threshold else "allow"
            )
            results.append((rule and rule.name, verdict, score, tokens))
        return pa.array(results, result_type)

    parsed = with_struct_fields(pages, make_struct(host=url_host(), path=url_path()))
    return with_struct_fields(parsed, classify("host", "path"))


def train_segmenter(
    pages: DataFrame, known_words: Sequence[str] = SEED_WORDS, max_words: int = 100_000
) -> Segmenter:
    """Build a segmenter from the top ``max_words`` words by document frequency in page text and
    hyphenated host names. ``known_words`` are always included, with a minimum frequency.
    """
    hyphenated = F.array_join(words(url_host(), r"[^.-]++(?=-)|(?<=-)[^.-]++"), " ")
    text = F.lower(F.concat_ws(" ", extract_visible_text(), hyphenated))
    doc_freqs = (
        pages.select(
            F.explode(F.array_distinct(words(text, r"\p{L}{2,}"))).alias("word")
        )
        .filter(F.length("word") <= MAX_WORD_LENGTH)
        .groupBy("word")
        .count()
    )
    with create_scratch_folder(pages.sparkSession) as folder:
        top_words = collect_top_rows(
            checkpoint_to_folder(doc_freqs, folder), F.col("count"), max_words
        )
    counts = dict(zip(*top_words.to_pydict().values()))
    min_known_count = max(1.0, sum(counts.values()) / 10_000)
    known_counts = {
        word: max(counts.get(word, 0), min_known_count) for word in known_words
    }
    return Segmenter(counts | known_counts)


def label_by_seed_words(
    pages: DataFrame, segmenter: Segmenter, seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Label each ``url`` as ``unwanted`` if any of its host tokens is a seed word."""
    tokens = _url_tokens(share(pages.sparkSession, segmenter), url_host(), F.lit(""))
    seed_tokens = F.lit([f"host:{word}" for word in seed_words]).cast("array<string>")
    return pages.select("url", F.arrays_overlap(tokens, seed_tokens).alias("unwanted"))


def train_url_classifier(
    labelled: DataFrame,
    segmenter: Segmenter,
    max_tokens: int = 200_000,
    smoothing: float = 1.0,
) -> UrlClassifier:
    """Train a classifier on ``url`` and the boolean label ``unwanted``, ignoring null labels.

    Tokens are counted once per host, so hosts with many pages do not dominate. The top
    ``max_tokens`` by relative frequency in either class are kept. Each class is smoothed towards
    the pooled frequencies with ``smoothing`` pseudo-counts. If there are no unwanted examples,
    every URL scores 0.
    """
    broadcast = share(labelled.sparkSession, segmenter)
    examples = labelled.select(
        url_host().alias("host"),
        url_path().alias("path"),
        F.col("unwanted").cast("boolean"),
    ).dropna()
    # Append an empty sentinel token to every URL to count the hosts in each class.
    tokens = F.array_append(_url_tokens(broadcast, F.col("host"), F.col("path")), "")
    with create_scratch_folder(labelled.sparkSession) as folder:
        counts = checkpoint_to_folder(
            examples.select("host", "unwanted", F.explode(tokens).alias("token"))
            .distinct()
            .groupBy("token")
            .agg(
                F.count_if("unwanted").alias("bad"),
                F.count_if(~F.col("unwanted")).alias("good"),
            ),
            folder,
        )
        bad_hosts, good_hosts = counts.filter("token = ''").select(
            "bad", "good"
        ).first() or (0, 0)
        counts = counts.filter("token != ''")
        total_bad, total_good = counts.agg(F.sum("bad"), F.sum("good")).first()
        if not total_bad:
            return UrlClassifier(segmenter, -math.inf, {})
        max_class_freq = F.greatest(
            F.col("bad") / total_bad, F.col("good") / max(total_good, 1)
        )
        top_tokens = zip(
            *collect_top_rows(counts, max_class_freq, max_tokens).to_pydict().values()
        )

    def log_ratio(bad: int, good: int) -> float:
        pseudo_count = smoothing * (bad + good) / (total_bad + total_good)
        bad_likelihood = (bad + pseudo_count) / (total_bad + smoothing)
        return math.log(
            bad_likelihood * (total_good + smoothing) / (good + pseudo_count)
        )

    prior = math.log(bad_hosts / (good_hosts + 1))
    return UrlClassifier(
        segmenter,
        prior,
        {token: log_ratio(bad, good) for token, bad, good in top_tokens},
    )


def _url_tokens(segmenter: Broadcast, host: Column, path: Column) -> Column:
    @F.arrow_udf("array<string>")
    def tokenize(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        token_lists = [
            tokens for _, _, tokens in _tokenize_urls(segmenter.value, hosts, paths)
        ]
        return pa.array(token_lists, pa.list_(pa.string()))

    return tokenize(host, path)


def _tokenize_urls(
    segmenter: Segmenter, hosts: pa.Array, paths: pa.Array
) -> Iterator[tuple[str, str, list[str]]]:
    split = lru_cache(maxsize=None)(segmenter.split)
    for host, path in zip(hosts.to_pylist(), paths.to_pylist()):
        tokens = [
            f"{part}:{word}"
            for part, text in (("host", host), ("path", path))
            for chunk in _LETTERS.findall(text.lower())
            for word in split(chunk)
        ]
        yield host, path, tokens
