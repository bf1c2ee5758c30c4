"""Language of web pages from their text, markup, address and host.

The evidence is fused as independent likelihoods under a prior:

* the text: byte trigrams against profiles counted over labelled documents;
* the language that the markup declares: how often pages in each language
  declare it, counted over all pages;
* the host: the languages of its other pages, smoothed towards those of its
  address suffix, and these towards those of all pages.

Counts over pages weigh each page by its text's language probabilities. A page
without text, declaration or address relies on what it has. Null languages of
documents are passed over; without profiles the result has null languages.
Repeated rows count as often as they occur.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import run_folder, stored

BINS = 1 << 14  # trigrams are hashed to this many counters
TEXT_WEIGHT = 0.1  # neighbouring trigrams overlap and repeat, so each counts for less
HOST_PAGES = 5.0  # pages that the suffix prior weighs against a host's own
SUFFIX_PAGES = 20.0  # pages that the overall prior weighs against a suffix's own

_SPECIAL = re.compile(r"<(!--|(?:script|style)\b)", re.I)
_ENDS = {"!--": re.compile("-->"), "script": re.compile(r"</script\s*>", re.I), "style": re.compile(r"</style\s*>", re.I)}
_ROOT = re.compile(r"<html\b", re.I)
_LANG = re.compile(r"\blang\s*=\s*[\"']?([a-z]{2,3})\b", re.I)
_HOST = re.compile(r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", re.I)


def visible_text(html: str) -> str:
    """A page without tags, comments, scripts and styles, in one pass however broken the markup is.

    Where the end of a comment, script or style is missing, only its opening tag
    goes. A bracket that no other closes is text.
    """
    parts, at, open_ended = [], 0, set()
    while (start := html.find("<", at)) >= 0:
        special = _SPECIAL.match(html, start)
        kind = special and special[1].lower()
        end = None
        if kind and kind not in open_ended:
            end = _ENDS[kind].search(html, special.end())
            if end is None:
                open_ended.add(kind)  # nor has any later one an end
        stop = end.end() if end else html.find(">", start) + 1
        if not stop:
            break
        parts.append(html[at:start])
        at = stop
    return " ".join([*parts, html[at:]])


def declared_language(html: str) -> str | None:
    """The language that the root tag of a page names."""
    at = 0
    while root := _ROOT.search(html, at):
        at = html.find(">", root.end())
        found = _LANG.search(html, root.end(), at if at >= 0 else len(html))
        if found or at < 0:
            return found and found[1].lower()
    return None


def trigrams(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams of a whole text."""
    data, counts = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8), np.zeros(BINS, np.int64)
    for at in range(0, max(len(data) - 2, 0), 1 << 20):
        d = data[at:at + (1 << 20) + 2].astype(np.uint32)
        mixed = (d[:-2] | d[1:-1] << 8 | d[2:] << 16) * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(18), minlength=BINS)
    return counts


def profiles(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of documents (text, lang) and the log share of each trigram bin in them.

    The driver receives one number a language and bin.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BINS, np.int64))
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                totals[lang] += trigrams(text.as_py())
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()),
                                              pa.array(counts[used])], ["lang", "bin", "n"])

    rows = (docs.select("lang", F.col("text").cast("string")).dropna().mapInArrow(count, "lang string, bin long, n long")
            .groupBy("lang", "bin").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r.lang for r in rows})
    counts = np.full((len(languages), BINS), 0.5)
    for r in rows:
        counts[languages.index(r.lang), r.bin] += r.n
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _read_pages(pages: DataFrame, languages: list[str], logs: np.ndarray) -> DataFrame:
    """page_id, host, suffix, declared and the log likelihood of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, declared, likelihoods = [], [], []
            for url, html in zip(batch.column("url").to_pylist(), batch.column("html")):
                html = html.as_py() or ""
                host = _HOST.match(url or "")
                hosts.append(host[1].lower() if host else None)
                declared.append(declared_language(html))
                found = TEXT_WEIGHT * (logs @ trigrams(visible_text(html)))
                likelihoods.append((found - np.logaddexp.reduce(found)).tolist())
            suffixes = [h and h.rpartition(".")[2] for h in hosts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(c, pa.string()) for c in (hosts, suffixes, declared)),
                 pa.array(likelihoods, pa.list_(pa.float64()))], ["page_id", "host", "suffix", "declared", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, host string, suffix string, declared string, text array<double>")


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Language of every page (page_id, url, html), learned from documents (text, lang).

    Returns page_id, host, declared, text_language (from the text alone),
    language and its probability.
    """
    languages, logs = profiles(docs)
    if not languages:
        return pages.select("page_id", *(F.lit(None).cast("string").alias(c) for c in (
            "host", "declared", "text_language", "language")), F.lit(None).cast("double").alias("probability"))
    size = range(len(languages))
    read = stored(_read_pages(pages, languages, logs), run_folder(pages.sparkSession, "language"), "pages")
    share = [F.exp(F.col("text")[k]) for k in size]

    def counted(*by: str) -> DataFrame:
        return read.groupBy(*by).agg(F.array(*(F.sum(s) for s in share)).alias("n"))

    overall = [x or 0.0 for x in (counted().first().n or [])] or [0.0] * len(languages)
    pages_total = sum(overall)
    overall = [(x + 1) / (pages_total + len(languages)) for x in overall]

    def smoothed(n: F.Column, prior: list[F.Column], weight: float) -> list[F.Column]:
        total = sum((n[k] for k in size), F.lit(weight))
        return [(n[k] + weight * prior[k]) / total for k in size]

    suffixes = counted("suffix").select("suffix", F.array(*smoothed(
        F.col("n"), [F.lit(x) for x in overall], SUFFIX_PAGES)).alias("prior"))
    hosts = counted("host", "suffix").join(suffixes, "suffix").select("host", "n", "prior")
    # Declared codes have two or three letters, so there are under 20,000.
    declared = counted("declared").where("declared is not null").select("declared", F.col("n").alias("declaring"))
    known = read.join(hosts, "host", "left").join(F.broadcast(declared), "declared", "left")

    def evidence(k: int) -> F.Column:
        # A page is no evidence for itself: its own share is taken off the counts.
        others = F.greatest(F.col("n")[k] - share[k], F.lit(0.0))
        size_of_host = sum((F.col("n")[j] for j in size), F.lit(HOST_PAGES - 1.0))
        host = F.log((others + HOST_PAGES * F.col("prior")[k]) / size_of_host)
        markup = F.log((F.greatest(F.col("declaring")[k] - share[k], F.lit(0.0)) + 0.5) / (overall[k] * pages_total + 1))
        return F.col("text")[k] + F.coalesce(host, F.lit(float(np.log(overall[k])))) + F.coalesce(markup, F.lit(0.0))

    fused = known.withColumn("fused", F.array(*(evidence(k) for k in size)))
    names = F.array(*map(F.lit, languages))
    best = F.array_max("fused")
    return fused.select(
        "page_id", "host", "declared",
        F.get(names, F.array_position("text", F.array_max("text")).cast("int") - 1).alias("text_language"),
        F.get(names, F.array_position("fused", best).cast("int") - 1).alias("language"),
        (1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("probability"))
