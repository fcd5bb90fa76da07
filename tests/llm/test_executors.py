"""Check that text operators tolerate task retries and do not need the package installed on executors."""

import pickle
import subprocess
import sys

from pyspark import TaskContext
from pyspark.sql import functions as F

from filmroom.llm import queries
from filmroom.llm.frames import _PickleByValue
from filmroom.llm.sharding import shuffle_into_shards
from filmroom.llm.token_counts import PieceCounter
from tests.llm.brute_force import to_multiset, generate_text


def test_broadcast_model_works_without_package_installed():
    counter = PieceCounter.load(queries.tokenizer_path("piece_bpe_32k.model"))
    script = "import pickle, sys, pyarrow; print(*pickle.load(sys.stdin.buffer).count(pyarrow.array(['the end'])))"
    stdout = subprocess.check_output(
        [sys.executable, "-I", "-c", script],
        input=pickle.dumps(_PickleByValue(counter)),
    )
    assert stdout.split() == [b"2"]


def test_shuffle_is_deterministic_under_task_retries(spark):
    @F.udf("string")
    def get_text_flaky(doc_id):
        if doc_id == 30 and TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is lost")
        return texts[doc_id]

    texts = [generate_text(doc_id, 5) for doc_id in range(60)]
    flaky_df = spark.range(0, 60, 1, 3).select(
        F.col("id").alias("doc_id"), get_text_flaky("id").alias("text")
    )
    baseline_df = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")
    assert to_multiset(shuffle_into_shards(flaky_df, 4)) == to_multiset(
        shuffle_into_shards(baseline_df, 4)
    )
