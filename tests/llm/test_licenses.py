import re

from tests.helpers import assert_same_rows
from tests.llm.corpus import mutate_text, generate_text, texts
from trailmart.llm import queries
from trailmart.llm.license_templates import TEMPLATES, LicenseTemplate
from trailmart.llm.licenses import BandingConfig, scan_licenses


def test_uses_fewest_bands_that_meet_collision_probability():
    bands = BandingConfig().bands(template_shingles=2)
    assert (1 - (2 / 6) ** 2) ** bands <= 0.001 < (1 - (2 / 6) ** 2) ** (bands - 1)
    assert (
        BandingConfig().bands(100)
        < bands
        < BandingConfig(collision_probability=0.99999).bands(2)
    )


def test_detects_every_template_at_every_offset_without_false_positives(spark):
    rows, expected = [], []
    for template_id, template in enumerate(TEMPLATES):
        num_words = len(re.findall(r"[a-z0-9]+", template.text.lower()))
        for offset in range(7):
            expected.append(
                (
                    len(rows),
                    template.license,
                    template_id,
                    1.0,
                    offset,
                    offset + num_words - 1,
                )
            )
            rows.append(
                (
                    len(rows),
                    f"{generate_text(len(rows), offset)}\n{template.text.upper()} {generate_text(template_id, 6 - offset)}",
                )
            )
    assert_same_rows(scan_licenses(texts(spark, rows)), expected)


def test_containment_matches_brute_force(spark, either_size):
    def get_shingles(text):
        return set(zip(text.split(), text.split()[1:]))

    template = generate_text("template", 80)
    rows = [
        (
            i,
            f"{generate_text(i, 50)} {mutate_text(template, i, i)} {generate_text(-i, 50)}",
        )
        for i in range(20)
    ]
    containments = [
        (
            doc_id,
            len(get_shingles(text) & get_shingles(template))
            / len(get_shingles(template)),
        )
        for doc_id, text in rows
    ]
    expected = [row for row in containments if row[1] >= 0.8]
    assert 5 < len(expected) < 15
    matches_df = scan_licenses(
        texts(spark, rows),
        [LicenseTemplate("own", template), LicenseTemplate("too short", "word")],
    )
    assert_same_rows(matches_df.select("doc_id", "containment"), expected)


def test_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "reserved"),
        (None, "Released under the MIT License."),
        *[(4, "All rights reserved. Licensed under CC BY-NC 4.0.")] * 2,
        (5, f"{generate_text(0, 60_000)} all rights reserved"),
        (6, f"all rights reserved {generate_text(0, 100)} all rights reserved"),
        (7, f"all rights {generate_text(0, 100)} rights reserved"),
    ]
    rights_reserved = "LicenseRef-All-Rights-Reserved"
    expected = [
        (None, "MIT", 0),
        (4, rights_reserved, 0),
        (4, "CC-BY-NC-4.0", 3),
        (5, rights_reserved, 60_000),
        (6, rights_reserved, 0),
    ]
    assert_same_rows(
        scan_licenses(texts(spark, rows)).select("doc_id", "license", "first_word"),
        expected,
    )


def test_empty_input(spark):
    assert scan_licenses(texts(spark, [])).collect() == []
    assert (
        scan_licenses(
            texts(spark, [(1, "All rights reserved.")]), templates=[]
        ).collect()
        == []
    )


def test_query_is_native_and_matches_regex_search(spark, sample_dir, assert_native):
    notices_df = queries.license_notices(spark, sample_dir)
    assert_native(notices_df)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected_df = docs.filter(r"text RLIKE r'(?i)under\W+the\W+MIT\W+License'")
    assert_same_rows(
        notices_df.filter("license = 'MIT'").select("doc_id"),
        expected_df.select("doc_id").collect(),
    )
