"""Memory that tasks need at once, and that workers keep after them."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from gaintree.llm.repeated_passages import _ints, _merge, _packed, _send_runs
from gaintree.llm.sequence_packing import VOCABULARY, _vocabulary, tokenize_pieces
from gaintree.llm.suffix_runs import anchors

from .texts import documents


def peak(work, *args):
    """Result of the work, and the most bytes that it held at once."""
    tracemalloc.start()
    try:
        return work(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_suffixes_of_long_texts_are_merged_in_little_memory():
    # random letters, made up for the test; every text is in both chunks
    data = np.random.default_rng(5).integers(97, 123, 1_000_000, dtype=np.uint8)
    offsets = np.arange(0, len(data) + 1, 10_000)
    place, pieces = anchors(data, offsets)
    runs = []
    for chunk in (0, 1):
        ids = np.arange(len(offsets) - 1) + 1000 * chunk
        texts = pa.table([[chunk], *([_packed(x)] for x in (ids, offsets, data))], ["chunk", "ids", "offsets", "data"])
        wanted = pa.table([[chunk], [_packed(pieces >> np.uint64(32))]], ["chunk", "pieces"])
        run, most = peak(_send_runs(1), texts, wanted)
        assert most < 50 * len(data)
        runs.append(run)
    found, most = peak(_merge, pa.concat_tables(runs))
    assert most < 500 * 2 * len(place)
    places = dict(zip(found["chunk"].to_pylist(), (_ints([x], np.uint32) for x in found["place"].to_pylist())))
    assert len(places[0]) == 0 and sorted(places[1]) == place.tolist()


def test_workers_keep_no_vocabulary_after_their_tasks(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    assert tokenize_pieces(documents(spark), path).agg({"length": "sum"}).first()[0] > 0

    def held(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_vocabulary.cache_info().currsize] * len(batch))], ["held"])

    assert {row.held for row in spark.range(0, 64, 1, 16).mapInArrow(held, "held bigint").collect()} == {0}
