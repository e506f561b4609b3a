"""Check that every corpus job runs without the library installed on the workers and handles multi-megabyte texts."""

import json
import os
import subprocess
import sys
from hashlib import sha1, sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import tallyfield
from tallyfield.cli import jobs_of
from tests.llm.support import reference_fingerprint, plain_leaf, generate_text, words

WITH_BLANKS = (generate_text(1, 1_000) + " ") * 300
WITHOUT_BLANKS = "".join(words(generate_text(2, 1_000))) * 360
TEXTS = [
    WITH_BLANKS,
    WITHOUT_BLANKS,
    *(generate_text(key, 8 if key % 2 else 80) for key in range(2, 40)),
]

SCRIPT = """
import json, sys
sys.path.insert(0, sys.argv[1])
from importlib.util import find_spec
from tallyfield.cli import jobs_of
from tallyfield.session import build_session, concurrently, shared_folder

spark = build_session("local[*]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"})
shared_folder(spark)
assert spark.sparkContext.range(1).map(lambda _: find_spec("tallyfield") is None).collect() == [True]
jobs = jobs_of("llm")
results = concurrently(spark, [lambda job=job: job(spark, ".").toArrow().to_pylist() for job in jobs.values()])
with open("results.json", "w") as file:
    json.dump(dict(zip(jobs, results)), file, default=str)
"""


@pytest.fixture(scope="module")
def results(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("elsewhere")
    keys = range(len(TEXTS))
    metadata = {
        "lang": ["en"] * len(TEXTS),
        "source": ["web"] * len(TEXTS),
        "n_chars": list(map(len, TEXTS)),
    }
    tables = {
        "documents": {"doc_id": keys, "text": TEXTS} | metadata,
        "labels": {
            "doc_id": keys,
            "quality": [1 - key % 2 for key in keys],
            "toxic": [0] * len(TEXTS),
        },
        "pages": {
            "page_id": keys,
            "url": [f"http://a.example/{key}" for key in keys],
            "html": TEXTS,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), work_dir / f"{name}.parquet")
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", SCRIPT, str(Path(tallyfield.__file__).parents[1])]
    process = subprocess.run(
        command,
        cwd=work_dir,
        env=env,
        capture_output=True,
        text=True,
        timeout=900,
        check=False,
    )
    assert process.returncode == 0, process.stderr[-3_000:]
    return json.loads((work_dir / "results.json").read_text())


def test_jobs_run_without_library_installed_on_workers(results):
    expected_counts = dict.fromkeys(jobs_of("llm"), len(TEXTS)) | {
        "filter_interactions": 600
    }
    assert {
        name: sum(not row.get("piece") for row in rows)
        for name, rows in results.items()
    } == expected_counts


@pytest.mark.parametrize("key", [0, 1], ids=["with-blanks", "without-blanks"])
def test_jobs_process_multi_megabyte_text_without_truncation(results, key):
    doc_rows = {
        job: [row for row in rows if key == row.get("doc_id", row.get("page_id"))]
        for job, rows in results.items()
    }
    text, tokens = TEXTS[key], words(TEXTS[key])
    raw_digest, normalized_digest = (
        sha256(variant.encode()).hexdigest() for variant in (text, " ".join(tokens))
    )
    expected = {
        ("quality_rules", "word_chars"): sum(map(len, tokens)),
        ("language_model_scores", "n_tokens"): len(tokens) + 1,
        ("simhash_groups", "fingerprint"): f"{reference_fingerprint(text):016x}",
        ("byte_bpe_round_trip", "decoded_sha256"): raw_digest,
        ("exact_duplicate_groups", "text_sha256"): raw_digest,
        ("page_main_text", "n_chars"): len(" ".join(tokens)),
        ("warc_round_trip", "payload_digest"): sha1(text.encode()).hexdigest(),
        ("repeated_passages", "kept_sha256"): normalized_digest,
        ("compressed_token_files", "n_tokens"): sum(
            chunk["length"] for chunk in doc_rows["packed_sequences"]
        ),
        ("verified_manifest", "leaf"): plain_leaf((key, "web", "en", len(text), text)),
    }
    assert (
        len(text.encode()) > 2_000_000
        and {(job, name): doc_rows[job][0][name] for job, name in expected} == expected
    )
    assert -len(text) < doc_rows["language_model_scores"][0]["score"] < -len(text) / 10
    assert 0 <= doc_rows["quality_scores"][0]["score"] <= 1
