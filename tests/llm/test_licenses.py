import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import generate_text, sort_rows
from ticksieve.llm.license_templates import TEMPLATES, load_license_templates
from ticksieve.llm.licenses import scan_licenses

CLAUSES = dict(reversed(TEMPLATES))
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def files(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, path string, text string")
    return df.withColumns(
        dict.fromkeys(["license", "folder", "passages", "cosine"], lit(1))
    )


def format_as_comment(text: str) -> str:
    words = text.split()
    return "".join(f"# {' '.join(words[i : i + 8])}\n" for i in range(0, len(words), 8))


def test_file_license_overrides_license_inherited_from_nearest_directory(spark):
    long_text = generate_text(0, 50_000) * 10 + "\nLicensed under CC BY-NC 4.0."
    spdx_tagged_text = "// SPDX-License-Identifier: BSD-3-Clause\nfn f() {}"
    cases = [
        ("a/LICENSE", f"Copyright 2020 Nobody\n\n{CLAUSES['MIT']}", "MIT", "own", None),
        ("a/main.py", "print(1)", "MIT", "inherited", "a"),
        ("./a//b/c/deep.py", None, "MIT", "inherited", "a"),
        ("a/vendor/COPYING.txt", CLAUSES["GPL-2.0"], "GPL-2.0", "own", None),
        ("a\\vendor\\x\\lib.c", "", "GPL-2.0", "inherited", "a/vendor"),
        (
            "a/vendor/own.py",
            format_as_comment(CLAUSES["Apache-2.0"]) + "x = 1",
            "Apache-2.0",
            "own",
            None,
        ),
        ("a/vendored/other.py", "x", "MIT", "inherited", "a"),
        ("a/odd/LICENSE", "Proprietary. All rights reserved.", "unknown", "own", None),
        ("a/odd/code.py", "x", "unknown", "inherited", "a/odd"),
        ("a/tools/license_check.py", "x", "MIT", "inherited", "a"),
        ("a/LICENSE.notes", None, "unknown", "own", None),
        (
            "ab/denial.txt",
            "This file is not licensed under the MIT License.",
            None,
            "none",
            None,
        ),
        ("ab/notes.txt", "I lost my driving license yesterday.", None, "none", None),
        ("b/long.txt", long_text, "CC-BY-NC-4.0", "own", None),
        ("b/tag.rs", spdx_tagged_text, "BSD-3-Clause", "own", None),
        ("c/LICENSE-MIT", "Released under the MIT License.", "MIT", "own", None),
        ("c/LICENSE-ISC", "Released under the ISC License.", "ISC", "own", None),
        *[("c/tied.py", "x", "ISC", "inherited", "c")] * 2,
        (None, "Released under the MIT License.", "MIT", "own", None),
        (None, None, None, "none", None),
    ]
    result_df = scan_licenses(
        files(spark, [(None, path, text) for path, text, *_ in cases])
    )
    rows = result_df.select("path", "license", "basis", "license_folder").collect()
    assert sort_rows(rows) == sort_rows(
        (path, *expected) for path, _, *expected in cases
    )


def reference_cosines(
    text: str, templates: list[tuple[str, str]]
) -> list[tuple[float, str]]:
    def count_terms(passage: str) -> Counter:
        words = re.findall(r"\w+", passage)
        return Counter([*words, *map(" ".join, zip(words, words[1:]))])

    def compute_tfidf(passage: str) -> dict[str, float]:
        weights = {}
        for term, count in count_terms(passage).items():
            doc_freq = max(
                sum(term in count_terms(template) for _, template in templates), 1
            )
            weights[term] = (1 + math.log(count)) * math.log(
                1 + len(templates) / doc_freq
            )
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text_vector = compute_tfidf(text)
    return [
        (
            sum(
                weight * text_vector.get(term, 0)
                for term, weight in compute_tfidf(template).items()
            ),
            name,
        )
        for name, template in templates
    ]


def test_custom_templates_match_reference_and_root_license_covers_all_paths(spark):
    templates = [
        ("A", "free to read and to read again at will"),
        ("B", "free to write as you see fit"),
        ("C", "do what you will with it and have fun"),
    ]
    rng = random.Random(0)
    vocabulary = " ".join(text for _, text in templates).split()
    texts = [
        " ".join(
            word if rng.random() < 0.7 else rng.choice(vocabulary)
            for word in text.split()
        )
        for _, text in templates * 100
    ]
    rows = [(n, f"x/{n}", text) for n, text in enumerate(texts)]
    rows += [(300, "LICENSE", templates[0][1]), (301, None, "")]
    actual = scan_licenses(files(spark, rows), templates).orderBy("doc_id").collect()
    best_matches = [max(reference_cosines(text, templates)) for text in texts]
    expected = [
        (*match, "own") if match[0] >= 0.6 else (1, "A", "inherited")
        for match in best_matches
    ]
    assert 50 < sum(basis == "own" for *_, basis in expected) < 250
    for row, (cosine, *license_and_basis) in zip(
        actual, [*expected, (1, "A", "own"), (None, None, "none")]
    ):
        assert [row.cosine, row.license, row.basis] == [
            pytest.approx(cosine),
            *license_and_basis,
        ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system keeps no licence texts"
)
@pytest.mark.parametrize("with_full_texts", [False, True])
def test_detects_correct_version_of_real_license_files(
    spark, tmp_path, with_full_texts
):
    spdx_ids = {
        name: name
        for name in ("Apache-2.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "LGPL-2.1")
    }
    spdx_ids |= {
        name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    spdx_ids |= {"MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0", "BSD": "BSD-3-Clause"}
    texts = {
        spdx: (SYSTEM_LICENSES_DIR / name).read_text()
        for name, spdx in spdx_ids.items()
    }
    if with_full_texts:
        for spdx, text in texts.items():
            (tmp_path / f"{spdx}.txt").write_text(text)
        # Strip the titles so that only the full-text templates can identify each license.
        texts = {spdx: text[200:] for spdx, text in texts.items()}
    rows = [(None, f"{spdx}/COPYING", text) for spdx, text in texts.items()]
    actual = scan_licenses(
        files(spark, rows), [*TEMPLATES, *load_license_templates(tmp_path)]
    ).collect()
    assert {row.path: row.license for row in actual} == {
        f"{spdx}/COPYING": spdx for spdx in texts
    }


def test_handles_empty_input(spark):
    assert scan_licenses(files(spark, [])).isEmpty()
