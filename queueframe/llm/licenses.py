"""Detect licenses in a file tree using only DataFrame operations.

Headers, notices and license files are matched against templates by the cosine similarity of sparse TF-IDF
vectors of word unigrams and bigrams. A file that declares no license inherits one from the license file in
its nearest enclosing directory.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queueframe.llm.corpus import literal_table
from queueframe.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from queueframe.plans.lookups import salted_join
from queueframe.storage.workspace import materialize, materialize_counted

UNKNOWN_LICENSE = "NOASSERTION"
MAX_TEMPLATE_BYTES = 8 << 20

# Matches LICENSE, COPYING and variants such as MIT-LICENSE.txt, LICENSE-GPL-2.0 and COPYING.LESSER, but not license.py.
LICENSE_FILE_PATTERN = (
    r"(^|/)([A-Z][A-Z0-9.]*[-_])?(?i)((un)?licen[sc]e|copying|copyright)v?\d?([-_][a-z0-9+]+(\.\d+)*)*"
    r"(\.(txt|md|rst|html|lesser|lib|mit|(apache|bsd|[al]?gpl|mpl)[-v\d.]*))*\z"
)
# A passage is scored if its lowercased text contains one of these, or a template keyword added by `build_keywords`.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
    "warrant",
    "cc by",
    "cc0",
)
# Maximum number of lines between two keyword lines of the same header.
_MAX_GAP = 4
# Longer templates are treated as full license texts rather than notices, which need a keyword in every sentence.
_NOTICE_CHARS = 2000
# A license file at least this similar to a template is a copy of it. Other license files may bundle several licenses,
# with the primary one in the title or opening. Any other passage must cover a minimum fraction of the text to count.
_COPY_MIN_COSINE = 0.9
_HEADER_CHARS = 1600
_MIN_SHARED_FRACTION = 0.2

_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+"
_VERSION_PATTERN = r"(?i)\b((version\s+|v\.?\s*)\d+(\.\d+)?|\d\.\d+\b|\d-clause)"
_SPDX_TAG_PATTERN = r"SPDX-License-Identifier:[ \t]*([(\w][\w.+()-]*(?: (?:OR|AND|WITH) [(\w][\w.+()-]*)*)(?<![.-])"
_DECLARATION_PATTERN = r"(?i)\blicen[sc]ed\s+under\b|\b(released|distributed|available)\s+under\b[^.]{0,80}\blicen[sc]e"
# Passage match types, ranked from the strongest evidence to the weakest.
_COPY, _OPENING, _TAGGED, _NOTICE, _UNKNOWN_NOTICE, _RESERVATION = range(6)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Resolve the license for each row of `files` (`path`, `text`).

    Drops `text` and adds four columns that overwrite any of the same name:

    - `license`: the file's own license, else the inherited one, else null. A license file or notice that matches no
      template yields `NOASSERTION`, which overrides ancestor licenses and is inherited like any other.
    - `origin`: `own`, `inherited` or null.
    - `cosine`: the similarity between the selected passage and its template, if any.
    - `license_path`: the file containing that passage.

    If a directory has several license files, the best match is used, with ties broken by path. Null and empty texts
    declare no license, and files with a null path inherit none. The path separator is `/`. Empty input returns no rows.
    """
    matches = materialize(match_licenses(files, templates, min_cosine))
    rows = files.select(
        F.struct("*").dropFields("text").alias("row"),
        F.xxhash64("text").alias("text_hash"),
    )
    # Salt the joins by row ID to avoid skew from duplicate texts and large directories.
    rows, n_rows = materialize_counted(
        rows.withColumn("number", F.monotonically_increasing_id())
    )
    file_licenses = materialize(
        salted_join(rows, matches, ["text_hash"], "number", "left", n_rows)
        .select("row", "number", F.col("row.path").alias("path"), "license", "cosine")
        .withColumn(
            "license",
            F.coalesce(
                "license",
                F.when(F.col("path").rlike(LICENSE_FILE_PATTERN), UNKNOWN_LICENSE),
            ),
        )
        .withColumn("directory", F.regexp_replace("path", r"[^/]*\z", ""))
    )
    license_info = F.struct("license", "cosine", F.col("path").alias("license_path"))
    dir_licenses = (
        file_licenses.filter(F.col("path").rlike(LICENSE_FILE_PATTERN))
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            F.min_by(
                license_info,
                F.struct(-F.coalesce("cosine", F.lit(0.0)), "path", "license"),
            ).alias("verdict")
        )
    )
    ancestors, n_ancestors = materialize_counted(
        file_licenses.select("directory")
        .distinct()
        .withColumn(
            "depth",
            F.explode(F.sequence(F.lit(0), F.regexp_count("directory", F.lit("/")))),
        )
        .withColumn(
            "ancestor",
            F.expr("if(depth = 0, '', substring_index(directory, '/', depth) || '/')"),
        )
    )
    ancestor_licenses = salted_join(
        ancestors,
        materialize(dir_licenses),
        ["ancestor"],
        "directory",
        count=n_ancestors,
    )
    inherited = ancestor_licenses.groupBy("directory").agg(
        F.max_by("verdict", "depth").alias("inherited")
    )
    has_own_license = F.col("license").isNotNull()
    resolved = F.when(has_own_license, license_info).otherwise(F.col("inherited"))
    new_cols = {
        "license": resolved.license,
        "origin": F.when(has_own_license, "own").when(
            F.col("inherited").isNotNull(), "inherited"
        ),
        "cosine": resolved.cosine,
        "license_path": resolved.license_path,
    }
    input_cols = [
        F.col("row")[name].alias(name)
        for name in files.columns
        if name.lower() not in ("text", *new_cols)
    ]
    joined = salted_join(
        file_licenses, materialize(inherited), ["directory"], "number", "left", n_rows
    )
    return joined.select(
        *input_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def match_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return `text_hash`, `license` and `cosine` for each distinct text that contains license information.

    A passage matches the most similar template scoring at least `min_cosine`, excluding templates with a conflicting
    version. A license file is classified by its full text if that is a copy of a template, or else by its opening. Next
    in priority is an SPDX tag, used as is, and then the passage with the largest overlap with its template. A notice
    that matches no template yields `NOASSERTION`, and "All rights reserved" applies only if nothing else is found.
    Ties are broken by license name.
    """
    if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"The templates are broadcast and may have {MAX_TEMPLATE_BYTES} bytes at most"
        )
    postings, idf, unseen_idf = _build_tfidf_index(files, templates)
    keys = {
        "passage_hash": F.xxhash64("passage"),
        "number": F.monotonically_increasing_id(),
    }
    passages, n_passages = materialize_counted(
        _extract_passages(files, build_keywords(templates)).withColumns(keys)
    )
    # Many files share a header, so deduplicate passages before scoring. Later steps reuse the same partitioning. The
    # partition count is fixed because AQE would size it from the passages, which are far smaller than their terms.
    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deduped = materialize(
        passages.select("passage_hash", "passage").dropDuplicates(["passage_hash"])
    )
    weight = F.col("weight") * F.coalesce("idf", F.lit(unseen_idf))
    squares = {
        "norm": F.col("weight") ** 2,
        "known_norm": F.when(F.col("idf").isNotNull(), F.col("weight") ** 2),
    }
    norms = {
        name: F.sqrt(F.sum(square).over(Window.partitionBy("passage_hash")))
        for name, square in squares.items()
    }
    dot_products = (
        _term_weights(deduped.repartition(n_partitions, "passage_hash"), "passage_hash")
        .join(F.broadcast(idf), "term", "left")
        .withColumn("weight", weight)
        .withColumns(norms)
        # Prune early: the cosine cannot exceed the fraction of a passage's norm that comes from template terms.
        .filter(F.round(F.col("known_norm") / F.col("norm"), 9) >= min_cosine)
        .join(F.broadcast(postings), "term")
        .groupBy(
            "passage_hash", "norm", "template", "license", "version", "template_norm"
        )
        .agg(F.sum(F.col("weight") * F.col("template_weight")).alias("product"))
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    cosine = F.round(F.col("product") / (F.col("norm") * F.col("template_norm")), 9)
    overlap = F.round(F.col("cosine") * F.col("template_norm"), 6).alias("shared")
    match = F.struct(
        -F.col("cosine"), "license", "template", "cosine", "version", overlap
    )
    # The collected list is bounded: each passage has at most one entry per template.
    candidates = (
        dot_products.withColumn("cosine", cosine)
        .filter(F.col("cosine") >= min_cosine)
        .groupBy("passage_hash")
    )
    scored = deduped.join(
        candidates.agg(F.sort_array(F.collect_list(match)).alias("near")),
        "passage_hash",
        "left",
    )
    rank = (
        F.when(
            (F.col("role") == "whole") & (F.col("cosine") >= _COPY_MIN_COSINE), _COPY
        )
        .when((F.col("role") == "opening") & (F.col("rank") <= _NOTICE), _OPENING)
        .otherwise(F.col("rank"))
    )
    return (
        salted_join(
            passages,
            materialize(_classify_passages(scored)),
            ["passage_hash"],
            "number",
            count=n_passages,
        )
        .groupBy("text_hash")
        .agg(
            F.min(F.struct(rank, -F.col("shared"), "license", "cosine")).alias("match")
        )
        .select("text_hash", "match.license", "match.cosine")
    )


def build_keywords(templates: Sequence[tuple[str, str]]) -> list[str]:
    """Return `LICENSE_KEYWORDS` plus enough template words for every notice sentence to contain a keyword."""
    splits = (
        re.split(_SENTENCE_END_PATTERN, text) if len(text) <= _NOTICE_CHARS else [text]
        for _, text in templates
    )
    parts = [part.lower() for sentences in splits for part in sentences]
    keywords = list(LICENSE_KEYWORDS)
    while word_counts := Counter(
        word
        for part in parts
        if not any(kw in part for kw in keywords)
        for word in set(re.findall(r"[^\W\d_]+", part))
    ):
        # Prefer long words, which are rare in other texts, then words shared by many sentences, to keep the list short.
        keywords.append(
            max(
                word_counts,
                key=lambda word: (
                    min(len(word), 8),
                    word_counts[word],
                    len(word),
                    word,
                ),
            )
        )
    return keywords


def _classify_passages(scored: DataFrame) -> DataFrame:
    """Derive each passage's `license`, `rank`, `cosine` and overlap (`shared`) from its candidates in `near`."""
    versioned = scored.withColumn("versions", _extract_versions("passage"))
    version_filter = "filter(near, one -> one.version IS NULL OR size(versions) = 0 OR array_contains(versions, one.version))"
    tag = F.nullif(F.regexp_extract("passage", _SPDX_TAG_PATTERN, 1), F.lit(""))
    rank = (
        F.when(F.col("tag").isNotNull(), _TAGGED)
        .when(F.col("best.license") != ALL_RIGHTS_RESERVED, _NOTICE)
        .when(
            F.col("passage").rlike(_DECLARATION_PATTERN)
            | F.expr("near IS NOT NULL AND best IS NULL"),
            _UNKNOWN_NOTICE,
        )
        .when(F.col("best").isNotNull(), _RESERVATION)
    )
    ranked = versioned.withColumns(
        {"best": F.get(F.expr(version_filter), 0), "tag": tag}
    ).withColumn("rank", rank)
    license_id = F.coalesce(
        "tag", F.when(F.col("rank") == _UNKNOWN_NOTICE, UNKNOWN_LICENSE), "best.license"
    )
    classified = ranked.filter("rank IS NOT NULL").withColumn("license", license_id)
    match = F.when(F.col("best.license") == F.col("license"), F.col("best"))
    overlap = F.coalesce(match.shared, F.lit(0.0))
    return classified.select(
        "passage_hash",
        "rank",
        "license",
        match.cosine.alias("cosine"),
        overlap.alias("shared"),
    )


def _extract_versions(text_col: str) -> Column:
    """Extract version numbers and clause counts in order of appearance, normalizing 2.0 to 2."""
    mentions = F.regexp_extract_all(text_col, F.lit(_VERSION_PATTERN), 0)
    return F.transform(
        mentions,
        lambda mention: F.regexp_replace(mention, r"(?i)^\D+|\.0$|-clause", ""),
    )


def _build_tfidf_index(
    files: DataFrame, templates: Sequence[tuple[str, str]]
) -> tuple[DataFrame, DataFrame, float]:
    """Return the templates' TF-IDF postings, the IDF of each term, and the IDF to use for unseen terms."""
    rows = (
        {"template": idx, "license": spdx, "passage": text}
        for idx, (spdx, text) in enumerate(templates)
    )
    templates_df = literal_table(
        files.sparkSession, rows, "template int, license string, passage string"
    )
    versioned = templates_df.withColumn(
        "version", F.get(_extract_versions("passage"), 0)
    )
    terms = materialize(_term_weights(versioned, "template", "license", "version"))
    idf = terms.groupBy("term").agg(
        (1 + F.log((1 + len(templates)) / (1 + F.count("*")))).alias("idf")
    )
    weighted = terms.join(idf, "term").withColumn(
        "template_weight", F.col("weight") * F.col("idf")
    )
    norm = F.sqrt(
        F.sum(F.col("template_weight") ** 2).over(Window.partitionBy("template"))
    )
    postings = materialize(weighted.withColumn("template_norm", norm).drop("weight"))
    return (
        postings.drop("idf"),
        postings.select("term", "idf").distinct(),
        1 + math.log(1 + len(templates)),
    )


def _term_weights(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute log-scaled term frequencies for each passage's lowercased unigrams and bigrams."""
    normalized = F.regexp_replace(F.lower("passage"), "licence", "license")
    words = passages.select(
        *keys,
        F.regexp_extract_all(normalized, F.lit(r"\p{L}+|[0-9]+(?:\.[0-9]+)?"), 0).alias(
            "words"
        ),
    )
    bigrams = F.expr(
        "transform(slice(words, 2, size(words)), (word, place) -> words[place] || ' ' || word)"
    )
    terms = words.select(*keys, F.explode(F.concat("words", bigrams)).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("weight"))


def _contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    # Bind the text to a lambda argument so it is lowercased once rather than once per keyword.
    return F.exists(
        F.array(F.lower(text)),
        lambda lowered: reduce(or_, (lowered.contains(kw) for kw in keywords)),
    )


def _extract_passages(files: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Extract candidate passages from anywhere in a text, as `text_hash`, `passage` and (for license files) `role`.

    Candidates are headers, plus sentences and lines containing a keyword. Lines and headers are also emitted with the
    next line, which may complete their last sentence. A license file always yields its `whole` text and its `opening`,
    but its other short passages are skipped because licenses mention each other.
    """
    is_license_file = F.coalesce(
        F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )
    filtered = files.filter(
        F.col("text").isNotNull()
        & (is_license_file | _contains_keyword(F.col("text"), keywords))
    )
    with_lines = filtered.select(
        "text",
        is_license_file.alias("is_license_file"),
        F.split("text", "\n").alias("lines"),
    )
    keyword_line_indices = F.transform(
        "lines", lambda line, idx: F.when(_contains_keyword(line, keywords), idx)
    )
    with_keyword_lines = with_lines.withColumn(
        "cued", F.array_compact(keyword_line_indices)
    )
    with_bounds = with_keyword_lines.selectExpr(
        "*",
        f"filter(cued, (line, i) -> coalesce(line - get(cued, i - 1) > {_MAX_GAP + 1}, true)) AS firsts",
        f"filter(cued, (line, i) -> coalesce(get(cued, i + 1) - line > {_MAX_GAP + 1}, true)) AS lasts",
    )

    def extract_headers(lines_after: int) -> Column:
        def join_lines(first: Column, last: Column) -> Column:
            return F.array_join(
                F.slice("lines", first + 1, last - first + 1 + lines_after), "\n"
            )

        return F.zip_with("firsts", "lasts", join_lines)

    lines = F.expr("transform(cued, line -> lines[line])")
    line_pairs = F.expr(
        r"transform(cued, line -> concat_ws('\n', lines[line], get(lines, line + 1)))"
    )
    sentences = F.flatten(
        F.transform(lines, lambda line: F.split(line, _SENTENCE_END_PATTERN))
    )
    candidates = F.concat(
        F.filter(sentences, lambda text: _contains_keyword(text, keywords)),
        lines,
        line_pairs,
        extract_headers(0),
        extract_headers(1),
    )
    long_passages = F.filter(
        candidates,
        lambda passage: F.octet_length(passage)
        >= _MIN_SHARED_FRACTION * F.octet_length("text"),
    )
    openings = (
        F.substring("text", 1, _HEADER_CHARS),
        F.get(lines, 0),
        F.get(line_pairs, 0),
    )
    license_file_passages = F.concat(
        F.array("text", *openings), F.array_distinct(long_passages)
    )
    passages = F.when(F.col("is_license_file"), license_file_passages).otherwise(
        F.array_distinct(candidates)
    )
    keyed = with_bounds.select(
        F.xxhash64("text").alias("text_hash"),
        "is_license_file",
        passages.alias("passages"),
    )
    # With a non-outer explode, the optimizer adds a filter that re-splits the whole text for every keyword line.
    exploded = keyed.select(
        "text_hash",
        "is_license_file",
        F.posexplode_outer("passages").alias("place", "passage"),
    )
    role = F.when(F.col("place") == 0, "whole").when(
        F.col("place") <= len(openings), "opening"
    )
    return exploded.select(
        "text_hash", "passage", F.when(F.col("is_license_file"), role).alias("role")
    )
