"""Classify URLs using explicit host and path rules, falling back to a weighted vocabulary.

One Aho-Corasick pass finds all terms in a URL. Only whole words match, so ``sussex`` and ``alphabet`` are
not false positives. A single *strict* term blocks a URL. *Soft* terms also occur in benign URLs, so they block
only when the combined weight of distinct matches reaches a threshold. No shuffle is required.
"""

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, regexp_extract, struct

from marmita.llm.corpus import ascii_lower, to_valid_utf8
from marmita.llm.workers import WorkerLocal

# The host runs from the first "://" to "/", "?" or "#", and the path from there to "?" or "#".
_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_NON_LETTERS = re.compile(r"[\W\d_]+")
_MATCH_RESULT_SCHEMA = pa.schema(
    {
        "rule": pa.string(),
        "verdict": pa.string(),
        "strict_hits": pa.int64(),
        "soft_hits": pa.int64(),
        "soft_weight": pa.float64(),
        "terms": pa.string(),
    }
)
_MATCH_RESULT_DDL = "rule STRING, verdict STRING, strict_hits LONG, soft_hits LONG, soft_weight DOUBLE, terms STRING"


def _normalize_text(text: str) -> str:
    """Lowercase the text and replace each run of non-letter characters with a single space."""
    return _NON_LETTERS.sub(" ", text.lower())


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlVocabulary:
    """Case-insensitive filter terms of one or more words. Any non-letter character is a word separator."""

    strict: Collection[str]
    soft: Mapping[str, float]
    soft_limit: float = 2.0

    def __post_init__(self):
        if not all(
            _normalize_text(term).strip() for term in (*self.strict, *self.soft)
        ):
            raise ValueError("Every term needs a letter")
        if not all(0 < weight < self.soft_limit for weight in self.soft.values()):
            raise ValueError(
                "A soft term must weigh something, but less than the limit"
            )


# Terms associated with adult, gambling, online pharmacy, spam and tracking sites.
DEFAULT_VOCABULARY = UrlVocabulary(
    strict=(
        "camgirl",
        "cialis",
        "hentai",
        "link farm",
        "porn",
        "porno",
        "spam farm",
        "viagra",
        "warez",
        "xxx",
    ),
    soft={
        "ads": 1.0,
        "adult": 1.5,
        "bet": 1.0,
        "bets": 1.5,
        "betting": 1.5,
        "bonus": 0.5,
        "casino": 1.5,
        "cheap": 0.5,
        "click": 0.5,
        "dating": 1.0,
        "escort": 1.5,
        "free": 0.5,
        "jackpot": 1.5,
        "nude": 1.5,
        "pharmacy": 1.0,
        "pills": 1.5,
        "poker": 1.0,
        "sex": 1.5,
        "slots": 1.0,
        "spam": 1.5,
        "track": 1.0,
        "webcam": 1.0,
        "win": 0.5,
        "x": 0.5,
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: UrlVocabulary = DEFAULT_VOCABULARY,
    key: str = "page_id",
) -> DataFrame:
    """Classify each ``url`` and return ``key``, ``host``, ``path``, ``rule``, ``verdict`` and match details.

    Match details are the ``strict_hits`` count, the distinct ``soft_hits`` count, their total ``soft_weight``
    and the matched ``terms``. The longest matching rule takes precedence, with ties broken by the longer host
    and then in favor of ``block``. If no rule matches, the vocabulary is used. A URL that is null or has no
    ``://`` has an empty host and path, so only the vocabulary applies. Empty URLs are allowed.
    """
    classified = _with_url_classification(
        pages.select(*{key, "url"}), rules, vocabulary
    )
    return classified.select(col("row")[key].alias(key), "host", "path", "findings.*")


def drop_blocked(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: UrlVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Keep rows that :func:`classify_urls` allows, preserving all columns."""
    return (
        _with_url_classification(pages, rules, vocabulary)
        .filter("findings.verdict = 'allow'")
        .select("row.*")
    )


def _with_url_classification(
    pages: DataFrame, rules: Sequence[Rule], vocabulary: UrlVocabulary
) -> DataFrame:
    if any(rule.verdict not in ("allow", "block") or not rule.host for rule in rules):
        raise ValueError("A rule needs a host and the verdict allow or block")
    args = (
        [tuple(rule) for rule in rules],
        list(vocabulary.strict),
        dict(vocabulary.soft),
        vocabulary.soft_limit,
    )
    classifier = WorkerLocal(pages.sparkSession, _UrlClassifier, *args)

    def classify_batch(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        results = map(
            classifier.get().findings,
            urls.to_pylist(),
            hosts.to_pylist(),
            paths.to_pylist(),
        )
        return pa.array(results, pa.struct(_MATCH_RESULT_SCHEMA))

    url = to_valid_utf8("url")
    parsed = pages.select(
        struct("*").alias("row"),
        url.alias("url"),
        ascii_lower(regexp_extract(url, _URL_PARTS, 1)).alias("host"),
        regexp_extract(url, _URL_PARTS, 2).alias("path"),
    )
    return parsed.withColumn(
        "findings", arrow_udf(classify_batch, _MATCH_RESULT_DDL)("url", "host", "path")
    )


class _UrlClassifier:
    """Classify each URL in time independent of the number of vocabulary terms and hosts with rules."""

    def __init__(
        self,
        rules: list[tuple],
        strict: list[str],
        soft: dict[str, float],
        soft_limit: float,
    ):
        self._soft = {term: soft[term] for term in soft.keys() - strict}
        self._soft_limit = soft_limit
        self._rules: dict[str, list[Rule]] = {}
        for rule in map(Rule._make, rules):
            self._rules.setdefault(rule.host, []).append(rule)
        self._most_labels = max(
            (host.count(".") + 1 for host in self._rules), default=0
        )
        self._automaton = ahocorasick.Automaton()
        for term in (*soft, *strict):
            normalized_term = _normalize_text(term).strip()
            self._automaton.add_word(normalized_term, (term, len(normalized_term)))
        self._automaton.make_automaton()

    def findings(self, url: str, host: str, path: str) -> tuple:
        hits = list(self._whole_words(f" {_normalize_text(unquote(url))} "))
        strict_hits = sum(term not in self._soft for term in hits)
        terms = sorted(set(hits))
        weights = [self._soft[term] for term in terms if term in self._soft]
        if rule := max(self._fitting_rules(host, path), key=_precedence, default=None):
            rule_name = rule.host + rule.path
            verdict = rule.verdict
        else:
            rule_name = None
            verdict = (
                "block" if strict_hits or sum(weights) >= self._soft_limit else "allow"
            )
        return (
            rule_name,
            verdict,
            strict_hits,
            len(weights),
            sum(weights),
            ",".join(terms),
        )

    def _whole_words(self, text: str) -> Iterator[str]:
        for end, (term, length) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            if text[end - length] == text[end + 1] == " ":
                yield term

    def _fitting_rules(self, host: str, path: str) -> Iterator[Rule]:
        labels = host.split(".")
        for count in range(1, min(len(labels), self._most_labels) + 1):
            yield from (
                rule
                for rule in self._rules.get(".".join(labels[-count:]), ())
                if path.startswith(rule.path)
            )


def _precedence(rule: Rule) -> tuple:
    return len(rule.host) + len(rule.path), len(rule.host), rule.verdict == "block"
