"""The language of web pages, from all evidence there is: text, markup, address and host.

Bayes' rule joins four parts, each of them a number per language:

* the text's likelihood under character trigrams of each language;
* the language that the markup declares, trusted as far as declarations agree with texts;
* the address suffix (``org``, ``fr``), by how often each language has it;
* the host's other pages.  A host with few pages is drawn towards its domain, and a small domain towards all pages.

Rates and priors come from grouped sums over all pages.  The trigram model is fitted on labelled documents, a sample of
bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.llm.url_filter import address_parts
from pollfacts.sources.storage import scratch_path
from pollfacts.sources.tables import read_table

#: Labelled documents to fit on, about; more change the trigram shares little.
FIT_DOCUMENTS = 10_000
BUCKETS = 1 << 14
#: Neighbouring trigrams say much the same; a text counts as at most this many independent ones.
INDEPENDENT = 25
#: Pages that the wider group counts as, in the prior of a host or domain.
STRENGTH = 5.0
NOT_TEXT = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
DECLARED = r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b"


def trigrams(text: str | None) -> np.ndarray:
    """How often each bucket of character trigrams occurs in a text; digits and signs count as gaps."""
    letters = " ".join("".join(c if c.isalpha() else " " for c in (text or "").lower()).split())
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), "<u4") if letters else np.zeros(0, "<u4")
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
    return np.bincount((mixed ^ mixed >> np.uint32(15)) % BUCKETS, minlength=BUCKETS)


def fit_trigrams(labelled: DataFrame, n_documents: int = FIT_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and the log shares of their trigrams, from about ``n_documents`` rows of ``doc_id, text, lang``.

    Without labelled documents there are no languages.
    """
    known = labelled.select("doc_id", "text", "lang").where("lang rlike '^[a-z]{2,3}$' and text is not null")
    share = min(1.0, n_documents / max(1, known.count()))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    chosen = known.where(place <= F.lit(min(int(share * 2**63), 2**63 - 1)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                sums[lang] = sums.get(lang, 0) + trigrams(text)
        for lang, total in sums.items():
            bucket = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": total[bucket]})

    found = chosen.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = found.toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    for i, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[i, own["bucket"].to_numpy(np.int64)] += own["n"].to_numpy(np.float64)
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def text_likelihood(text: str | None, shares: np.ndarray) -> np.ndarray:
    """Log likelihood of a text under each language, as if of ``INDEPENDENT`` trigrams at most; zeros without letters."""
    counts = trigrams(text)
    n = counts.sum()
    return shares @ counts * (min(n, INDEPENDENT) / n) if n else np.zeros(len(shares))


def _sums(column: str, n: int) -> Column:
    return F.array(*[F.sum(F.get(column, F.lit(i))) for i in range(n)])


def _towards(counts: Column, wider: Column) -> Column:
    """Shares by counts, with the wider group's shares counted as ``STRENGTH`` pages."""
    total = F.aggregate(counts, F.lit(0.0), lambda t, x: t + x)
    return F.zip_with(counts, wider, lambda n, share: (n + STRENGTH * share) / (total + STRENGTH))


def identify_languages(pages: DataFrame, languages: list[str], shares: np.ndarray) -> DataFrame:
    """``page_id``, ``lang``, ``probability``, ``text_lang`` (by text alone) and ``declared`` for each row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored, and repeated rows stay.  What is null or
    missing gives no evidence; a page without any gets the most common language.  Without ``languages`` only
    ``declared`` is known.
    """
    spark, n = pages.sparkSession, len(languages)
    known = F.array(*map(F.lit, languages))
    in_markup = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), DECLARED, 1)).alias("declared")
    if not languages:
        return pages.selectExpr(
            "page_id", "string(null) as lang", "double(null) as probability", "string(null) as text_lang", "html"
        ).select("page_id", "lang", "probability", "text_lang", in_markup)

    @F.pandas_udf("array<double>")
    def by_text(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = []
            for text in batch:
                likelihood = text_likelihood(unescape(text or ""), shares)
                odds = np.exp(likelihood - likelihood.max())
                found.append(np.maximum(odds / odds.sum(), 1e-12))
            yield pd.Series(found)

    host, _ = address_parts(F.col("url"))
    host = F.regexp_replace(host, r":\d*$", "")
    path = scratch_path(spark, "page-languages")
    pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(host, r"([^.]*\.)?[^.]*$", 0).alias("domain"),
        F.regexp_extract(host, r"[^.]*$", 0).alias("suffix"),
        in_markup,
        by_text(F.regexp_replace("html", NOT_TEXT, " ")).alias("text"),
    ).write.parquet(path)
    found = spark.read.parquet(path)
    best = lambda odds: F.get(known, (F.array_position(odds, F.array_max(odds)) - 1).cast("int"))

    agree = F.when(F.col("declared").isin(languages), (F.col("declared") == best(F.col("text"))).cast("double"))
    totals = found.agg(_sums("text", n).alias("all"), F.sum(agree).alias("agree"), F.count(agree).alias("n")).first()
    pages_per_language = [x or 0.0 for x in totals["all"]]
    overall = [(x + 1) / (sum(pages_per_language) + n) for x in pages_per_language]
    trust = ((totals["agree"] or 0.0) + 1) / (totals["n"] + 2)
    says, silent = math.log(trust), math.log((1 - trust) / max(1, n - 1))
    wide = F.array(*map(F.lit, overall))

    hosts = found.groupBy("host", "domain").agg(_sums("text", n).alias("on_host"))
    domains = found.groupBy("domain").agg(_sums("text", n).alias("on_domain"))
    suffixes = found.groupBy("suffix").agg(_sums("text", n).alias("on_suffix"))
    hosts = hosts.join(domains, "domain").select("host", "on_host", _towards(F.col("on_domain"), wide).alias("domain_prior"))
    joined = found.join(hosts, "host").join(suffixes, "suffix")

    others = F.zip_with("on_host", "text", lambda all_, own: F.greatest(all_ - own, F.lit(0.0)))
    prior = _towards(others, F.col("domain_prior"))
    per_language = F.array(*[F.lit(x + 1.0) for x in pages_per_language])
    suffix = F.zip_with("on_suffix", per_language, lambda here, all_: (here + 1) / (all_ + 1))
    declared = F.transform(
        known, lambda lang: F.when(~F.col("declared").isin(languages), 0.0).when(F.col("declared") == lang, says).otherwise(silent)
    )
    parts = F.arrays_zip(F.col("text").alias("t"), prior.alias("p"), suffix.alias("s"), declared.alias("d"))
    scored = joined.withColumn("score", F.transform(parts, lambda x: F.log(x["t"]) + F.log(x["p"]) + F.log(x["s"]) + x["d"]))
    odds = F.aggregate("score", F.lit(0.0), lambda t, x: t + F.exp(x - F.array_max("score")))
    return scored.select(
        "page_id", best(F.col("score")).alias("lang"), (1 / odds).alias("probability"), best(F.col("text")).alias("text_lang"), "declared"
    )


def page_language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every page, by a trigram model of the documents' languages."""
    languages, shares = fit_trigrams(read_table(spark, source_dir, "documents"))
    return identify_languages(read_table(spark, source_dir, "pages"), languages, shares)
