import random
import re

import pytest

from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
    uses_python,
)
from vitalstrata.llm import queries
from vitalstrata.llm.license_scan import LICENSE_NAMES, NOTICES, Template, scan_licenses


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_matches(text: str | None, templates, containment: float) -> list[tuple]:
    """Find matches by brute force, comparing every text block with every template."""
    words, matches = split_words(text), []
    blocks = {
        start: set(words[start : start + 64]) for start in range(0, len(words), 32)
    }
    for template in templates:
        phrase = split_words(template.text)
        if template.verbatim:
            starts = (start for start, word in enumerate(words) if word == phrase[0])
            scores = {
                start: 1.0
                for start in starts
                if words[start : start + len(phrase)] == phrase
            }
        else:
            scores = {
                start: len(block & set(phrase)) / len(set(phrase))
                for start, block in blocks.items()
            }
        matches += [
            (offset, template.label, template.text, score)
            for offset, score in scores.items()
            if score >= containment
        ]
    return sorted(matches)


def check_against_brute_force(spark, rows, templates, containment: float) -> int:
    scanned_df = scan_licenses(make_documents_df(spark, rows), templates, containment)
    actual = sort_rows(
        (row.doc_id, row.n_words, list(map(tuple, row.matches)))
        for row in scanned_df.collect()
    )
    assert not uses_python(scanned_df)
    assert actual == sort_rows(
        (
            doc_id,
            len(split_words(text)),
            reference_matches(text, templates, containment),
        )
        for doc_id, text in rows
    )
    return sum(len(matches) for _, _, matches in actual)


@pytest.mark.parametrize("containment", [0.5, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, containment):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(150)]

    def generate_text(num_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 151)], k=num_words)
        )

    templates = [
        Template(f"t{n}", generate_text(rng.randint(1, 25))) for n in range(25)
    ] + [Template("v", "w0 w0", True)]
    rows = [(doc_id, generate_text(rng.randint(0, 150))) for doc_id in range(120)]
    assert check_against_brute_force(spark, rows, templates, containment) > 100


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "MIT\n-- license; mit licensed, éMIT license"),
        (4, "license of MIT"),
    ]
    rows += [
        (5, "x " * 31 + "GNU General Public License"),
        (6, generate_prose(1, 100_000) + " Apache_License"),
    ]
    rows += [(7, "All rights reserved"), (7, "All rights reserved"), (None, "CC BY-SA")]
    rows += [
        (
            8,
            "Permission is hereby granted, free of cost, to any person obtaining a copy of this software",
        )
    ]
    assert check_against_brute_force(spark, rows, LICENSE_NAMES + NOTICES, 0.9) == 7
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), [Template("nothing", "...")])


def test_report_matches_reference_on_sample_corpus(spark, corpus_dir, corpus_texts):
    expected = []
    for doc_id, text in sorted(corpus_texts.items()):
        name_matches, notice_matches = reference_matches(
            text, LICENSE_NAMES, 0.9
        ), reference_matches(text, NOTICES, 0.9)
        starts = [match[0] for match in name_matches]
        match_stats = len(starts), min(starts, default=None), max(starts, default=None)
        labels = (
            ",".join(sorted({match[1] for match in matches}))
            for matches in (name_matches, name_matches + notice_matches)
        )
        score = max((match[3] for match in name_matches + notice_matches), default=0)
        expected.append((doc_id, len(split_words(text)), *match_stats, *labels, score))
    assert collect_sorted_rows(
        queries.license_labels(spark, corpus_dir)
    ) == expected and any(row[2] for row in expected)
