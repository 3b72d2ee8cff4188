"""Detect license notices anywhere in a text, using MinHash LSH for retrieval and exact containment for verification.

Texts are lowercased and tokenized into alphanumeric words. Notices can be as short as three words, so shingles
are word bigrams. Each sliding window of shingles gets a MinHash signature, whose bands are looked up in an index
of the templates' windows. Only texts with a band collision are read again, to compute the template's containment
at that position. The scan uses only built-in Spark functions and never shuffles the windows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    lower,
    regexp_extract_all,
)

from trailmart.llm.license_templates import TEMPLATES, LicenseTemplate
from trailmart.llm.tables import literal_table
from trailmart.operators.joins import broadcast_if_small, join_null_safe
from trailmart.schemas import TableSpec
from trailmart.storage.scratch import materialize

# Limit on the total number of template bands, since they are broadcast.
MAX_TEMPLATE_BANDS = 4_000_000

_TEMPLATES_SPEC = TableSpec(
    "templates", {"template": "int", "license": "string", "text": "string"}
)
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SHINGLES_EXPR = "zip_with(slice(words, 1, size(words) - 1), slice(words, 2, size(words)), (a, b) -> xxhash64(a, b))"


@dataclass(frozen=True)
class BandingConfig:
    """LSH settings: windows of ``window`` shingles start every ``stride`` shingles, with ``rows`` hashes per band."""

    window: int = 6
    stride: int = 3
    rows: int = 2
    collision_probability: float = 0.999

    def bands(self, template_shingles: int) -> int:
        """Return the band count needed for a notice and its template to collide with at least ``collision_probability``.

        The bound holds for any passage containing ``window - stride + 1`` consecutive template shingles, or all
        of a shorter template. Such a run fits entirely within one text window, and the template has a window at
        every offset, so the similarity computed here is a lower bound on the two windows' Jaccard similarity.
        """
        run_length = min(template_shingles, self.window - self.stride + 1)
        similarity = run_length / (
            self.window + min(template_shingles, self.window) - run_length
        )
        usable_fraction = (
            1 - run_length ** (1 - self.rows)
            if self.needs_two_shingles(template_shingles)
            else 1
        )
        band_miss_probability = max(1 - usable_fraction * similarity**self.rows, 1e-9)
        return math.ceil(
            math.log(1 - self.collision_probability, band_miss_probability)
        )

    def needs_two_shingles(self, template_shingles: int) -> bool:
        """Return whether to exclude a template's single-shingle bands, which would match bigrams like "of the"."""
        return (
            self.rows > 1 and min(template_shingles, self.window - self.stride + 1) > 2
        )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and matching license template.

    Columns: ``doc_id``, ``license``, ``template`` (its index in ``templates``), ``containment`` (the fraction of
    the template's distinct shingles found in one span of the text, at least ``min_containment``), and that span's
    zero-based ``first_word`` and ``last_word``. When matches overlap, e.g. for two versions of one license, only
    the best is kept, ranked by highest containment, then longest template, then lowest template index.

    Ties between spans go to the earliest. Null and empty texts match nothing, and long texts are never truncated.
    Duplicate rows are deduplicated, null ids are treated like any other id, other columns are ignored, and empty
    input gives empty output. Templates with fewer than two words match nothing.
    """
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    templates_df = _with_words(
        literal_table(documents.sparkSession, _TEMPLATES_SPEC, template_rows)
    ).filter("size(words) > 1")
    templates_df = materialize(
        templates_df.selectExpr(
            "*",
            f"array_distinct({_SHINGLES_EXPR}) AS wanted",
            "size(words) - 1 AS length",
        )
    )
    lengths = [row.length for row in templates_df.select("length").collect()]
    band_count = max(map(banding.bands, lengths), default=1)
    if band_count * sum(lengths) > MAX_TEMPLATE_BANDS:
        raise ValueError(
            "too much template text for one scan; scan for a part of the templates at a time"
        )

    texts = documents.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")
    candidates = materialize(
        _retrieve_candidates(
            texts,
            _build_template_index(templates_df, lengths, banding, band_count),
            banding,
            band_count,
        )
    )
    candidate_docs = _with_words(
        join_null_safe(texts, broadcast_if_small(candidates), _DOCUMENT_KEY)
    )
    return _select_best_notices(
        _verify_candidates(
            candidate_docs, templates_df, banding.window, min_containment
        )
    )


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "words", regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]++"), 0)
    ).drop("text")


def _compute_band_keys(
    df: DataFrame,
    keep: Sequence[str],
    banding: BandingConfig,
    stride: int,
    band_count: int,
) -> DataFrame:
    """Compute the ``key`` of each band of each window, with the window's offset (``place``). The last may be short.

    Windows and bands are exploded into rows rather than kept as arrays, so all hashing stays in one codegen loop.
    """
    window_starts = f"sequence(0, greatest(size(words) - 2 - {banding.window - stride}, 0), {stride})"
    positions = [
        f"least(place + {offset}, size(words) - 2)" for offset in range(banding.window)
    ]
    shingles = {
        f"shingle_{i}": f"hash(get(words, {position}), get(words, {position} + 1))"
        for i, position in enumerate(positions)
    }
    all_seeds = (
        f"array({', '.join(f'hash({i})' for i in range(band_count * banding.rows))})"
    )
    seeds = {
        f"seed_{row}": f"get({all_seeds}, band + {band_count * row})"
        for row in range(banding.rows)
    }
    min_function = "least" if len(shingles) > 1 else ""
    minhashes = [
        f"{min_function}({', '.join(f'hash({shingle} ^ {seed})' for shingle in shingles)})"
        for seed in seeds
    ]
    return (
        df.selectExpr("*", f"explode_outer({window_starts}) AS place")
        .selectExpr(
            *keep, "place", *(f"{expr} AS {name}" for name, expr in shingles.items())
        )
        .selectExpr("*", f"explode_outer(sequence(0, {band_count - 1})) AS band")
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in seeds.items()))
        .selectExpr(*keep, "place", f"xxhash64({', '.join(minhashes)}) AS key")
    )


def _build_template_index(
    templates_df: DataFrame,
    lengths: Sequence[int],
    banding: BandingConfig,
    band_count: int,
) -> DataFrame:
    """Map each band ``key`` to its ``template`` and its window's approximate shingle offset (``depth``)."""
    multi_shingle_templates = templates_df.filter(
        col("length").isin(set(filter(banding.needs_two_shingles, lengths)))
    )
    single_shingle_keys = _compute_band_keys(
        multi_shingle_templates, ["template"], replace(banding, window=1), 1, band_count
    )
    return materialize(
        _compute_band_keys(templates_df, ["template"], banding, 1, band_count)
        .join(single_shingle_keys, ["template", "key"], "left_anti")
        .selectExpr("key", "template", f"place - place % {banding.window} AS depth")
        .distinct()
    )


def _retrieve_candidates(
    texts: DataFrame, index: DataFrame, banding: BandingConfig, band_count: int
) -> DataFrame:
    """Collect each colliding text's candidates (``guesses``): a ``template`` and its approximate start (``origin``)."""
    band_keys = _compute_band_keys(
        _with_words(texts), _DOCUMENT_KEY, banding, banding.stride, band_count
    )
    candidates_agg = F.expr(
        "collect_set(struct(template, place - depth AS origin)) AS guesses"
    )
    return (
        band_keys.join(broadcast(index), "key")
        .groupBy(*_DOCUMENT_KEY)
        .agg(candidates_agg)
    )


def _verify_candidates(
    candidate_docs: DataFrame,
    templates_df: DataFrame,
    window: int,
    min_containment: float,
) -> DataFrame:
    """Filter candidates by exact containment, padding each span to allow for offset error and inserted words."""
    padding = f"({2 * window} + int(length DIV 4))"
    match_positions = "filter(transform(stretch, (shingle, at) -> if(array_contains(wanted, shingle), at, -1)), at -> at >= 0)"
    return (
        candidate_docs.selectExpr(
            *_DOCUMENT_KEY, "guesses", f"{_SHINGLES_EXPR} AS shingles"
        )
        .selectExpr(*_DOCUMENT_KEY, "shingles", "inline_outer(guesses)")
        .join(broadcast(templates_df.drop("words")), "template")
        .withColumn("first", F.expr(f"greatest(origin - {padding}, 0)"))
        .withColumn(
            "stretch",
            F.expr(
                f"slice(shingles, first + 1, greatest(origin + length + {padding} - first, 0))"
            ),
        )
        .withColumn(
            "containment",
            F.expr("size(array_intersect(wanted, stretch)) / size(wanted)"),
        )
        .filter(col("containment") >= min_containment)
        .withColumn("places", F.expr(match_positions))
        .selectExpr(
            "*",
            "first + array_min(places) AS first_word",
            "first + array_max(places) + 1 AS last_word",
        )
    )


def _select_best_notices(matches: DataFrame) -> DataFrame:
    fields = "license, template, containment, first_word, last_word"
    rank_expr = "struct(-containment AS a, -length AS b, template, last_word - first_word AS c) AS standing"
    best_per_template = matches.groupBy(*_DOCUMENT_KEY, "template").agg(
        F.expr(f"min(struct({rank_expr}, {fields})) AS notice")
    )
    overlaps_better_match = "other.standing < own.standing AND other.first_word < own.last_word AND own.first_word < other.last_word"
    return (
        best_per_template.groupBy(*_DOCUMENT_KEY)
        .agg(collect_list("notice").alias("notices"))
        .selectExpr(
            "doc_id",
            f"inline(filter(notices, own -> NOT exists(notices, other -> {overlaps_better_match})))",
        )
        .drop("standing")
    )
