"""Tasks write token files directly, so partial output from a failed attempt must never be read."""

import subprocess
import sys
from pathlib import Path

import tallyfield
from tallyfield.llm.recipe import WORD_TOKENIZER
from tallyfield.llm.tables import resolve_tokenizer_path
from tallyfield.llm.token_store import TokenStore
from tests.llm.support import collect_row_counts

# Enabling task retries requires a separate Spark session. The script injects the task failures.
SCRIPT = """
import sys
library, documents, tokenizer, target = sys.argv[1:]
sys.path.insert(0, library)
from pyspark import TaskContext
from tallyfield.llm.encoders import TextEncoder
from tallyfield.llm.token_store import TokenStore
from tallyfield.session import build_session

class FailingMidway(TextEncoder):
    begun = None

    def encode(self, texts):
        task = TaskContext.get()
        if task.attemptNumber() == 0 and self.begun == task.taskAttemptId():
            raise OSError("the task is lost")
        self.begun = task.taskAttemptId()
        return super().encode(texts)

small = {"spark.sql.shuffle.partitions": "3", "spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
spark = build_session("local[2, 3]", small | {"spark.sql.adaptive.coalescePartitions.enabled": "false"})
TokenStore.write(spark.read.parquet(documents), tokenizer, target, 1, 5_000, FailingMidway)
"""


def test_token_store_ignores_partial_files_from_failed_task_attempts(
    spark, source, tmp_path
):
    docs_path = f"{source}/documents.parquet"
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    args = (
        str(Path(tallyfield.__file__).parents[1]),
        docs_path,
        tokenizer_path,
        f"{tmp_path}/retried",
    )
    command = [sys.executable, "-c", SCRIPT, *args]
    process = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=600, check=False
    )
    assert process.returncode == 0, process.stderr[-3_000:]

    retried_store = TokenStore(spark, f"{tmp_path}/retried")
    baseline_store = TokenStore.write(
        spark.read.parquet(docs_path), tokenizer_path, f"{tmp_path}/undisturbed", 1
    )
    assert (
        len(list(tmp_path.glob("retried/*.rpg")))
        == 2 * retried_store.shards().select("file").distinct().count()
        == 6
    )
    assert collect_row_counts(retried_store.documents()) == collect_row_counts(
        baseline_store.documents()
    )
