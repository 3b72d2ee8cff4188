"""Detect benchmark contamination in documents, even when an item's numbers, names or units have been changed.

Each text is converted to a template that replaces those words with typed placeholders (slots). N-gram windows of
the document and item templates are hash-joined, and the matches in each alignment are checked for slot
consistency: each item value must always map to the same value, and distinct names must remain distinct.

Names are detected by capitalization, which a copy in different case loses. Windows of the case-folded words
are therefore joined too, as templates without slots. Only Spark built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract_all, struct, xxhash64

from trailmart.operators.joins import broadcast_if_small, is_broadcastable, bloom_filter
from trailmart.storage.scratch import materialize

# Matches a run of letters, a number, a kana or Chinese character, or a unit symbol.
_WORD_PATTERN = r"[\p{L}\p{M}&&[^぀-鿿]]++|[0-9]++(?:[.,][0-9]++){0,8}|[぀-鿿\p{Sc}%°]"

# English number words, common units, and function words that are not names when capitalized to start a sentence.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
""".split()
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft yard
    yards mile miles mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml l liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours day days week
    weeks month months year years mph kph degree degrees ° percent % cent cents dollar dollars euro euros $ € £ ¥
""".split()
FUNCTION_WORDS = """
    a after all an and are as at before but by did do does each every find for from he her his how i if in is it
    of on she so that the their then there they this to was we what when where which who why with you
""".split()

_NUMBER, _NAME, _UNIT = 1, 2, 3
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_item_words: int = 5,
    min_matched_words: int = 13,
    min_matched_fraction: float = 0.5,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``) that it leaks.

    An item leaks if consistent windows cover at least ``min_matched_words`` or ``min_matched_fraction`` of its
    words. Output columns: ``doc_id``, ``text_hash`` (distinguishes texts that share an ID), ``item_id``,
    ``item_words``, ``matched_words`` and ``verbatim_words`` (words matched without slot substitutions).

    Items shorter than ``window_size`` must match in full; those under ``min_item_words`` are too short to detect
    reliably and are ignored. Null and empty texts never match, and long texts are not truncated. Duplicate rows in
    either input yield one row, null IDs are ordinary IDs, other columns are ignored, and empty input yields no rows.
    """
    index = materialize(_build_item_windows(benchmark, window_size, min_item_words))
    lengths = sorted(
        row.length for row in index.select("length").distinct().collect()
    ) or [window_size]
    texts = _canonicalize(
        documents.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")
    )
    windows = _explode_windows(texts, lengths).selectExpr(
        *_DOCUMENT_KEY,
        "place",
        "key",
        f"slice(words, place + 1, {window_size}) AS found",
    )
    matches = (
        windows if is_broadcastable(index) else bloom_filter(windows, index, "key")
    ).join(broadcast_if_small(index), "key")

    slot_bindings = "transform(slots, slot -> struct(slot.type AS type, slot.value AS value, found[slot.at] AS filler))"
    alignments = matches.groupBy(
        *_DOCUMENT_KEY,
        "item_id",
        "item_words",
        "verbatim",
        F.expr("place - item_place"),
    ).agg(
        F.expr(
            f"{_array_union_agg_expr('sequence(item_place, item_place + length - 1)')} AS covered"
        ),
        F.expr(f"{_array_union_agg_expr(slot_bindings)} AS fillings"),
    )
    slot_values = "transform(fillings, filling -> struct(filling.type, filling.value))"
    bound_names = f"filter(fillings, filling -> filling.type = {_NAME}).filler"
    return (
        alignments.filter(
            " AND ".join(
                f"size(array_distinct({expr})) = size({expr})"
                for expr in (slot_values, bound_names)
            )
        )
        .groupBy(*_DOCUMENT_KEY, "item_id", "item_words")
        .agg(
            F.expr(f"size({_array_union_agg_expr('covered')}) AS matched_words"),
            F.expr(
                f"size({_array_union_agg_expr('if(verbatim, covered, NULL)')}) AS verbatim_words"
            ),
        )
        .filter(
            f"matched_words >= least({min_matched_words}, {min_matched_fraction} * item_words)"
        )
    )


def flag_contamination(
    documents: DataFrame, leaks: DataFrame, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_columns`` for each row of ``documents``, with a summary of its ``leaks`` from ``find_leaks``.

    Adds ``contaminated``, the ``leaked_items`` count, the maximum ``matched_words`` of any item, and whether any
    item was ``reparameterised``. These replace passthrough columns of the same name.
    """
    row_key = F.expr(
        "named_struct('doc_id', doc_id, 'text_hash', text_hash) AS row_key"
    )
    leak_stats = leaks.groupBy(row_key).agg(
        F.expr("count(*) AS items"),
        F.expr("max(matched_words) AS words"),
        F.expr("bool_or(verbatim_words < matched_words) AS changed"),
    )
    output_exprs = {
        "contaminated": "items IS NOT NULL",
        "leaked_items": "coalesce(items, 0)",
        "matched_words": "coalesce(words, 0)",
        "reparameterised": "coalesce(changed, false)",
    }
    passthrough = struct(
        *(name for name in keep_columns if name.lower() not in output_exprs)
    ).alias("kept")
    keyed_documents = documents.select(
        passthrough, "doc_id", xxhash64("text").alias("text_hash")
    ).select("kept", row_key)
    joined = keyed_documents.join(
        broadcast_if_small(materialize(leak_stats)), "row_key", "left"
    )
    return joined.selectExpr(
        "kept.*", *(f"{expr} AS {name}" for name, expr in output_exprs.items())
    )


def _canonicalize(df: DataFrame) -> DataFrame:
    """Replace ``text`` with two equal-length arrays: ``words`` (case-folded word hashes) and ``template``."""

    def build_in_predicate(words: Sequence[str]) -> str:
        return f"""folded IN ({", ".join(f"xxhash64('{word}')" for word in words)})"""

    placeholder = f"""
        CASE WHEN (word < ':' AND word >= '0') OR {build_in_predicate(NUMBER_WORDS)} THEN {_NUMBER}
             WHEN {build_in_predicate(UNITS)} THEN {_UNIT}
             WHEN xxhash64(word) != folded AND NOT {build_in_predicate(FUNCTION_WORDS)} THEN {_NAME}
             ELSE folded END
    """
    return (
        df.withColumn("written", regexp_extract_all("text", lit(_WORD_PATTERN), 0))
        .withColumn(
            "words", F.expr("transform(written, word -> xxhash64(lower(word)))")
        )
        .withColumn(
            "template",
            F.expr(f"zip_with(written, words, (word, folded) -> {placeholder})"),
        )
        .drop("text", "written")
    )


def _window_key_expr(column: str, length: int) -> str:
    values = ", ".join(f"get({column}, place + {offset})" for offset in range(length))
    return f"xxhash64({length if column == 'words' else -length}, {values})"


def _explode_windows(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Explode each text into one row per window, with its start position (``place``) and join ``key``."""
    keys = ", ".join(
        _window_key_expr(column, length)
        for column in ("words", "template")
        for length in lengths
    )
    # With a non-outer explode, the optimizer would infer a non-empty filter that canonicalizes each text again.
    positions = texts.selectExpr("*", "posexplode_outer(words) AS (place, word)")
    return positions.selectExpr("*", f"explode_outer(array({keys})) AS key")


def _build_item_windows(
    benchmark: DataFrame, window_size: int, min_item_words: int
) -> DataFrame:
    """Build item windows with their slots, excluding templates that are mostly slots as they would match any table."""
    items = _canonicalize(benchmark.select("item_id", "text").distinct())
    slots = f"""filter(
        transform(slice(template, place + 1, length), (type, at) -> struct(at, type, words[place + at] AS value)),
        slot -> slot.type IN ({_NUMBER}, {_NAME}, {_UNIT}))"""
    windows = (
        items.selectExpr(
            "*",
            "size(words) AS item_words",
            f"least(size(words), {window_size}) AS length",
        )
        .filter(f"item_words >= {max(1, min_item_words)}")
        .selectExpr("*", "explode(sequence(0, item_words - length)) AS place")
        .selectExpr("*", "explode(array(true, false)) AS verbatim")
        .selectExpr("*", f"if(verbatim, array(), {slots}) AS slots")
        .filter("2 * size(slots) <= length")
    )
    cases = " ".join(
        f"WHEN {length} THEN if(verbatim, {_window_key_expr('words', length)}, {_window_key_expr('template', length)})"
        for length in range(max(1, min(min_item_words, window_size)), window_size + 1)
    )
    columns = [
        "item_id",
        "item_words",
        "place AS item_place",
        "length",
        "verbatim",
        "slots",
    ]
    return windows.selectExpr(f"CASE length {cases} END AS key", *columns)


def _array_union_agg_expr(array_expr: str) -> str:
    """Build a SQL aggregate for the distinct elements of a group's arrays. Item length bounds the result size."""
    return f"array_distinct(flatten(collect_set({array_expr})))"
