"""The language of web pages, from their text, markup, address and host taken together.

Each source of evidence gives a likelihood for every language, and Bayes' rule joins them:

* text: byte triples, counted over all texts of a table with known languages;
* markup: the language that the page declares, which is mostly right;
* address: a host ending or first folder that names a language;
* host: how the other pages of the host are spread over languages. A host with few pages leans on
  its site, and a site on the whole table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.scan import scan_texts, sum_tables
from eventide.llm.url_filter import url_host, url_path
from eventide.llm.words import slices, text_buffers
from eventide.session import materialize

BUCKETS = 1 << 14
# Without its end, a comment or script hides the rest of the page, and no character is searched again and again.
_HIDDEN = re.compile(
    rb"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<nav\b(?:(?!<nav\b).)*?</nav\s*>|<!--.*?(?:-->|\Z)|<[^<>]*>|&\w+;"
)

# What a browser doesn't read as tags. Without its end, a comment or script goes on to the end of the page.
_NOT_TAGS = r"(?is)<!--(?:-?>|.*?(?:-->|\z))|<(script|style)\b.*?(?:</\1\s*>|\z)"


def _triples(data: np.ndarray) -> np.ndarray:
    """Bucket of each three neighbouring bytes, A-Z as a-z."""
    lower = data.astype(np.uint32) | np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint32)
    joined = (lower[:-2] << 16) | (lower[1:-1] << 8) | lower[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - 14)


@dataclass(frozen=True)
class LanguageModel:
    """Log likelihood of each bucket of byte triples (rows) in each language (columns)."""

    languages: tuple[str, ...]
    likelihood: np.ndarray


def train_language_model(texts: DataFrame, most_languages: int = 200) -> LanguageModel:
    """Count byte triples of all of ``texts`` (``text``, ``lang``) by language.

    Rows without a text or language are left out. ``most_languages`` bounds the model's size; more
    languages than that are an error.
    """
    known = texts.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, column in slices(batch, batch.column("text")):
                offsets, data = text_buffers(column)
                for lang, low, high in zip(part.column("lang").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                    table = sums.setdefault(lang, np.zeros(BUCKETS))
                    if high - low > 2:
                        np.add.at(table, _triples(data[low:high]), 1)
        return sums

    languages = [row["lang"] for row in known.select("lang").distinct().limit(most_languages + 1).collect()]
    if len(languages) > most_languages:
        raise ValueError(f"more than {most_languages} languages")
    counts = sum_tables(known, count)
    table = np.array([counts[lang] for lang in sorted(counts)]).reshape(-1, BUCKETS).T + 0.5
    return LanguageModel(tuple(sorted(counts)), np.log(table / table.sum(axis=0)))


def text_evidence(pages: pa.Array, model: LanguageModel, most: float = 50.0) -> list[np.ndarray]:
    """Log likelihood of each page's visible text in each language, relative to the likeliest.

    Neighbouring triples depend on each other, so a long text counts as ``most`` independent ones.
    """
    evidence = []
    for page in pages.to_pylist():
        data = np.frombuffer(_HIDDEN.sub(b" ", (page or "").encode()), np.uint8)
        if len(data) < 3:
            evidence.append(np.zeros(len(model.languages)))
            continue
        counts = np.bincount(_triples(data), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        score = counts[used] @ model.likelihood[used] * min(1.0, most / (len(data) - 2))
        evidence.append(score - score.max())
    return evidence


def _named(languages: Sequence[str], said: Column, trust: float) -> Column:
    """Log likelihood, for each language, of a source that names one and is right with chance ``trust``."""
    wrong = float(np.log((1 - trust) / max(1, len(languages) - 1)))
    known = said.isin(*languages)
    return F.array(*[
        F.when(known & (said == lang), float(np.log(trust))).when(known, wrong).otherwise(0.0) for lang in languages
    ])


def _posterior(evidence: Column) -> Column:
    """Probabilities in proportion to the exponential of log evidence."""
    top = F.array_max(evidence)
    weights = F.transform(evidence, lambda x: F.exp(x - top))
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    return F.transform(weights, lambda w: w / total)


def identify_languages(
    pages: DataFrame, model: LanguageModel, url: str = "url", html: str = "html", strength: float = 5.0
) -> DataFrame:
    """Return ``row`` (the input row without its html) and ``found``: ``lang``, ``probability``, ``declared``, ``host``.

    A page that is NULL or empty and says nothing of its language gets the likeliest of its host; ties go to
    the first language by name. Rows without a valid address share one host. ``strength`` is the number of pages
    that a site's spread over languages counts for at its hosts, and the whole table's at its sites. A page's own
    share is taken out of its host's before it is judged. Without languages in the model, ``lang`` is NULL.
    """
    languages = model.languages
    if not languages:
        nothing = "CAST(NULL AS string) AS lang, CAST(NULL AS double) AS probability, CAST(NULL AS string) AS declared"
        rest = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html]).alias("row")
        return pages.select(rest, F.struct(*[F.expr(e) for e in nothing.split(", ")], url_host(F.col(url)).alias("host")).alias("found"))
    shared = pages.sparkSession.sparkContext.broadcast(model)
    read = scan_texts(pages, html, lambda: lambda t: {"text": text_evidence(t, shared.value)}, "text array<double>")
    address, source = F.col(f"row.`{url}`"), F.col(f"row.`{html}`")
    tags = F.regexp_replace(source, _NOT_TAGS, " ")
    said = F.lower(F.regexp_extract(tags, r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    # A column of its own, so that each page is searched once and not again for each language.
    read, declared = read.withColumn("declared", said), F.col("declared")
    host = url_host(address)
    folder = F.lower(F.regexp_extract(url_path(address), r"^/([A-Za-z]{2})(?:/|$)", 1))
    ending = F.regexp_extract(host, r"\.([a-z]{2})$", 1)
    local = read.select(
        F.struct(*[F.col(f"row.`{c}`") for c in pages.columns if c != html]).alias("row"),
        F.nullif(declared, F.lit("")).alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]*\.?[^.]*)$", 1).alias("site"),
        F.zip_with(
            F.zip_with("found.text", _named(languages, F.coalesce(declared, F.lit("")), 0.9), lambda a, b: a + b),
            F.zip_with(_named(languages, folder, 0.8), _named(languages, ending, 0.8), lambda a, b: a + b),
            lambda a, b: a + b,
        ).alias("evidence"),
    )
    local = materialize(local.withColumn("own", _posterior(F.col("evidence"))), "pages")

    numbers = range(len(languages))
    by_host = local.groupBy("site", "host").agg(F.array(*[F.sum(F.col("own")[i]) for i in numbers]).alias("host_sum"))
    by_site = by_host.groupBy("site").agg(F.array(*[F.sum(F.col("host_sum")[i]) for i in numbers]).alias("site_sum"))
    whole = by_site.agg(*[F.sum(F.col("site_sum")[i]) for i in numbers]).first()
    everywhere = np.array([x or 0.0 for x in whole]) + 1.0
    everywhere = F.array(*[F.lit(float(x)) for x in everywhere / everywhere.sum()])

    def spread(sums: Column, wider: Column) -> Column:
        """Shares of ``sums`` after adding ``strength`` pages spread as ``wider``."""
        total = F.aggregate(sums, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(sums, wider, lambda a, b: (a + strength * b) / (total + strength))

    priors = by_host.join(by_site, "site").select("host", "host_sum", spread(F.col("site_sum"), everywhere).alias("site_share"))
    joined = local.join(priors, "host")
    others = F.zip_with("host_sum", "own", lambda a, b: F.greatest(a - b, F.lit(0.0)))
    prior = F.transform(spread(others, F.col("site_share")), lambda p: F.log(p))
    fused = joined.withColumn("chance", _posterior(F.zip_with("evidence", prior, lambda a, b: a + b)))
    best = F.array_max("chance")
    named = F.get(F.array(*[F.lit(x) for x in languages]), (F.array_position("chance", best) - 1).cast("int"))
    return fused.select(
        "row", F.struct(named.alias("lang"), best.alias("probability"), "declared", "host").alias("found")
    )
