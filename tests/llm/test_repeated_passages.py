import time

import numpy as np
import pyarrow as pa

from orderlens.llm.repeated_passages import VALUES, expand, repeated_values, squeeze


def asked(blocks):
    rows = [{"part": 3, "block": str(i), "found": squeeze(np.array(values, np.uint32))} for i, values in enumerate(blocks)]
    return pa.Table.from_pylist(rows, VALUES)


def test_replies_hold_what_occurs_more_than_once():
    replies = repeated_values(asked([[1, 5, 5, 9], [2, 9], [7], [2, 9, 2 ** 32 - 1]]))
    assert [expand(found).tolist() for found in replies["found"].to_pylist()] == [[5, 9], [2, 9], [], [2, 9]]
    assert [expand(found).tolist() for found in repeated_values(asked([[4]]))["found"].to_pylist()] == [[]]


def test_small_blocks_do_not_pay_for_all_repeats():
    common = np.arange(0, 3_000_000, 3)
    table = asked([common, common, *([i, 3_000_001 + i] for i in range(3_000))])
    start = time.process_time()
    replies = repeated_values(table)["found"].to_pylist()
    assert time.process_time() - start < 8
    assert expand(replies[0]).tolist() == common.tolist()
    assert [expand(found).tolist() for found in replies[2:6]] == [[0], [], [], [3]]
