import re
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from skyledger.llm.shared import releasing


def test_stages_return_tables_that_need_no_python(spark):
    """Else the session's settings decide how many texts a Python step gets at once."""
    docs = spark.createDataFrame([(1, "a few words"), (2, None)], "doc_id long, text string")
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert packed.inputFiles()
    assert "MapInArrow" not in packed._jdf.queryExecution().toString()
    assert {r["doc_id"] for r in packed.collect()} == {1, 2}


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_a_step_gives_its_memory_back():
    def used_mb():
        return int(re.search(r"\nPss_Anon:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024

    last = []

    def step(batches):
        held = [bytearray(b"x") * 50_000 for _ in range(4000)]
        last.append(bytearray(b"x") * 50_000)  # stays in use above all others
        yield len(held)

    before = used_mb()
    assert list(releasing(step)(iter([]))) == [4000]
    assert used_mb() - before < 50
    assert len(last) == 1
