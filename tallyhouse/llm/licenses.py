"""Detect the license of every file in a set of repositories using only Spark SQL functions.

License files, and notices anywhere in other files, are matched against templates by cosine
similarity of sparse TF-IDF vectors. Passages are deduplicated first, so one that appears in
millions of files is scored once. A file without its own notice inherits the license of the nearest
enclosing directory that has a license file. Each directory is exploded into its ancestors and
joined by path, which avoids collecting a directory's files into a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    SEE_LICENSE_FILE,
    build_standard_templates,
)
from tallyhouse.llm.tasks import store, sanitise_text
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import lookup_join

# SPDX value for a license that could not be identified.
UNKNOWN_LICENSE = "NOASSERTION"

# Templates are broadcast, so their total length is limited.
MAX_TEMPLATE_CHARACTERS = 8_000_000

# A paragraph containing any of these keywords is treated as a notice.
NOTICE_KEYWORDS = (
    "cc by",
    "cc0",
    "copyright",
    "gplv",
    "licen",
    "permission",
    "public domain",
    "redistribut",
    "reserved",
    "unencumbered",
    "warrant",
)

_LICENSE_FILE_PATTERN = (
    r"(?i)^(?!.*\.(c|cc|cpp|cs|go|h|java|js|json|php|py|rb|rs|scala|sh|ts)$)"
    r"(\w+-)?((un)?licen[cs]e|copying)([-._].*)?$"
)
_BLANK_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+(?=\p{L})"
# Version numbers are separate tokens, even in "v2.0".
_WORD_PATTERN = r"[0-9]+\.[0-9]+|v(?=[0-9])|[\p{L}\p{N}]+"
# A license file containing any of these keywords is not classified as all rights reserved.
_GRANT_KEYWORDS = ("grant", "permission", "permitted")
_SPDX_TAG_PATTERN = rf"spdx-license-identifier:\s*+(?!{ALL_RIGHTS_RESERVED.lower()})"

# Maximum paragraphs per passage, since license clauses can span several paragraphs.
_CLAUSES = 5
# Minimum number of terms for a passage to count as license text rather than a mention.
_LICENSE_TEXT_TERMS = 40


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_cosine: float = 0.7,
    keywords: Sequence[str] = NOTICE_KEYWORDS,
) -> DataFrame:
    """Detect each file's license, given its ``doc_id``, ``repo``, ``path`` and ``text``.

    Returns the first three columns plus ``license``, its ``cosine`` similarity, ``declared_in``
    (the path of the declaring file) and ``origin``: ``license_file``, ``header``, ``inherited``, or
    ``none``, in which case the other added columns are null. ``templates`` holds (identifier,
    text) pairs.

    A passage matches its most similar template if the score is at least ``min_cosine``, with ties
    broken by identifier. Within a file, the first license text takes precedence, then the first
    mention. An all-rights-reserved notice ranks last. It is ignored if the file refers to a license
    file, or is itself a license file with grant language that matches no template.

    An unmatched license file is ``NOASSERTION`` and still blocks inheritance from parent
    directories. If a directory has several license files, the first identified one by path is
    inherited. A file with an unmatched SPDX tag is also ``NOASSERTION``, since it declares its own
    license.

    Null text is treated as having no notice, and a null ``repo`` as a regular repository. A file
    with a null path takes no part in inheritance. Duplicate input rows each produce an output row.
    """
    segments = F.filter(F.split("path", "/"), lambda segment: ~segment.isin("", "."))
    file_name = F.coalesce(F.try_element_at(segments, F.lit(-1)), F.lit(""))
    prepared = files.select(
        F.col("doc_id").cast("long"),
        *(F.col(name).cast("string") for name in ("repo", "path")),
        F.lower(sanitise_text()).alias("text"),
    ).withColumns(
        {
            "file": F.monotonically_increasing_id(),
            "directory": F.slice(
                segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))
            ),
            "is_license_file": file_name.rlike(_LICENSE_FILE_PATTERN),
        }
    )
    candidate_text = F.when(
        F.col("is_license_file") | _contains_keyword(F.col("text"), keywords),
        F.col("text"),
    )
    prepared = store(prepared.withColumn("text", candidate_text)).rows

    vectors = _build_template_vectors(
        files.sparkSession, templates or build_standard_templates()
    )
    passages = store(_extract_candidate_passages(prepared, keywords)).rows
    matches = store(_match_templates(passages, vectors, min_cosine)).rows
    file_matches = lookup_join(passages.drop("text"), matches, ["passage"], "inner")
    declared = store(_with_declared_license(prepared, file_matches)).rows
    inherited = lookup_join(
        declared,
        _resolve_inherited_licenses(declared),
        ["repo", "directory"],
        nulls_match=True,
    )

    declares_license = F.col("is_license_file") | F.col("license").isNotNull()
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(declares_license, "header")
        .when(F.col("bequest").isNotNull(), "inherited")
        .otherwise("none")
    )
    resolved = inherited.withColumns(
        {
            "origin": origin,
            "bequest": F.when(declares_license, _build_declaration_struct()).otherwise(
                F.col("bequest")
            ),
        }
    )
    return resolved.select("doc_id", "repo", "path", "bequest.*", "origin")


def _contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return F.greatest(
        F.lit(False), F.lit(False), *(text.contains(keyword) for keyword in keywords)
    )


def _build_declaration_struct() -> Column:
    identifier = F.coalesce("license", F.lit(UNKNOWN_LICENSE)).alias("license")
    return F.struct(identifier, "cosine", F.col("path").alias("declared_in"))


def _extract_candidate_passages(files: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Extract the passages that may declare a license.

    Candidates are each notice paragraph, its sentences and lines that contain a keyword, and a
    multi-paragraph window starting at it. ``passage`` is a hash of ``text``, and ``place`` is the
    index of its first paragraph.
    """

    def build_candidates(paragraph: Column, index: Column) -> Column:
        window_text = F.array_join(F.slice("paragraphs", index + 1, _CLAUSES), " ")
        parts = F.concat(
            *(
                F.split(paragraph, _SENTENCE_END_PATTERN + suffix)
                for suffix in ("", r"|\n")
            )
        )
        keyword_parts = F.filter(parts, lambda part: _contains_keyword(part, keywords))
        texts = F.array_distinct(
            F.concat(F.array(paragraph, window_text), keyword_parts)
        )
        return F.when(
            _contains_keyword(paragraph, keywords)
            | (F.col("is_license_file") & (index == 0)),
            texts,
        )

    with_paragraphs = files.filter("text IS NOT NULL").withColumn(
        "paragraphs", F.split("text", _BLANK_LINE_PATTERN)
    )
    candidates = with_paragraphs.select(
        "file", F.posexplode(F.transform("paragraphs", build_candidates))
    )
    texts = candidates.selectExpr("file", "pos AS place", "explode(col) AS text")
    return texts.withColumn("passage", F.unhex(F.md5("text")))


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram in lowercase texts."""
    normalized = F.replace("text", F.lit("licence"), F.lit("license"))
    words = texts.select(
        *keys, F.regexp_extract_all(normalized, F.lit(_WORD_PATTERN), 0).alias("words")
    )
    bigrams = "zip_with(words, slice(words, 2, size(words)), (a, b) -> a || ' ' || b)"
    terms = words.selectExpr(
        *keys, f"explode(concat(words, {bigrams})) AS term"
    ).dropna()
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index from each term to its ``idf`` and L2-normalized template weights.

    IDF is computed across licenses and scaled so that an out-of-vocabulary term has an IDF of 1.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(f"The templates exceed {MAX_TEMPLATE_CHARACTERS} characters.")
    license_ids = F.lit([license_id for license_id, _ in templates])
    template_texts = F.lit([text.lower() for _, text in templates])
    entries = F.arrays_zip(license_ids, template_texts).cast(
        "array<struct<license string, text string>>"
    )
    texts = spark.range(1, numPartitions=1).select(
        F.posexplode(entries).alias("template", "entry")
    )
    texts = texts.select("template", "entry.*")

    num_licenses = len({license_id for license_id, _ in templates})
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    idf = (1 + F.log((num_licenses + 1) / (doc_freq + 1))) / (
        1 + F.log(F.lit(num_licenses + 1))
    )
    weighted = _compute_term_frequencies(texts, "template", "license").withColumn(
        "idf", idf
    )
    weight = F.col("tf") * F.col("idf")
    normalized_weight = weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    by_term = weighted.withColumn("weight", normalized_weight).groupBy("term", "idf")
    return by_term.agg(
        F.collect_list(F.struct("template", "license", "weight")).alias("uses")
    )


def _match_templates(
    passages: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best ``license``, its ``cosine`` and the ``terms`` count per matching ``passage``.

    All subsequent aggregations reuse the partitioning from the shuffle that deduplicates passages.
    """
    terms = _compute_term_frequencies(
        passages.select("passage", "text").dropDuplicates(["passage"]), "passage"
    )
    weight = (F.col("tf") * F.coalesce("idf", F.lit(1.0))).alias("own")
    weighted = terms.join(F.broadcast(vectors), "term", "left").select(
        "passage", "uses", weight
    )
    passage_window = Window.partitionBy("passage")
    norm = F.sqrt(F.sum(F.expr("own * own")).over(passage_window))
    in_vocab_norm = F.sqrt(
        F.sum(F.expr("if(uses IS NULL, 0, own * own)")).over(passage_window)
    )
    stats = {
        "norm": norm,
        "known": in_vocab_norm,
        "terms": F.count("*").over(passage_window),
    }
    # Prune early: the norm of the unit vector's in-vocabulary part is an upper bound on the cosine.
    candidates = weighted.withColumns(stats).filter(
        F.expr("known / norm + 1e-9") >= min_cosine
    )
    scores = (
        candidates.select(
            "passage", "terms", F.expr("own / norm AS own"), F.inline("uses")
        )
        .groupBy("passage", "terms", "template", "license")
        .agg(F.round(F.sum(F.expr("own * weight")), 9).alias("cosine"))
        .filter(F.col("cosine") >= min_cosine)
    )
    return first_per_key(
        scores.drop("template"), ["passage"], [F.desc("cosine"), "license"]
    )


def _with_declared_license(files: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the ``license`` and ``cosine`` of each file's top-ranked match, and drop ``text``."""
    license_id = F.col("license")
    is_mention = F.col("terms") < _LICENSE_TEXT_TERMS
    priority_keys = [
        license_id == ALL_RIGHTS_RESERVED,
        license_id == SEE_LICENSE_FILE,
        is_mention,
    ]
    best_matches = first_per_key(
        matches, ["file"], [*priority_keys, "place", F.desc("cosine"), license_id]
    )
    declared = best_matches.filter(license_id != SEE_LICENSE_FILE).select(
        "file", "license", "cosine"
    )

    text = F.coalesce("text", F.lit(""))
    is_license_file = F.col("is_license_file")
    flags = {
        "grants": text.rlike(_SPDX_TAG_PATTERN)
        | (is_license_file & _contains_keyword(text, _GRANT_KEYWORDS)),
        "tagged": text.rlike(_SPDX_TAG_PATTERN) & ~is_license_file,
    }
    joined = files.withColumns(flags).drop("text").join(declared, "file", "left")
    is_valid_match = F.when(
        license_id == ALL_RIGHTS_RESERVED, ~F.col("grants")
    ).otherwise(license_id.isNotNull())
    license_columns = {
        "license": F.when(is_valid_match, license_id).when(
            F.col("tagged"), UNKNOWN_LICENSE
        ),
        "cosine": F.when(is_valid_match, F.col("cosine")),
    }
    return joined.withColumns(license_columns).drop(*flags)


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the nearest license file's declaration (``bequest``) per repository and directory."""
    sort_key = F.expr("(license IS NULL, path, license, -cosine)")
    licensed_dirs = files.filter("is_license_file").groupBy(
        "repo", F.col("directory").alias("ancestor")
    )
    licensed_dirs = store(
        licensed_dirs.agg(
            F.min_by(_build_declaration_struct(), sort_key).alias("bequest")
        )
    ).rows

    directories = (
        files.select("repo", "directory").filter("directory IS NOT NULL").distinct()
    )
    ancestors_sql = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    ancestors = store(directories).rows.withColumn(
        "ancestor", F.explode(F.expr(ancestors_sql))
    )
    licensed_ancestors = lookup_join(
        ancestors, licensed_dirs, ["repo", "ancestor"], "inner", nulls_match=True
    )
    nearest_license = F.max_by("bequest", F.size("ancestor")).alias("bequest")
    return store(
        licensed_ancestors.groupBy("repo", "directory").agg(nearest_license)
    ).rows
