"""The words that the toxicity network reads."""

import numpy as np
import pyarrow as pa

from shopstream.llm import toxicity


def test_all_of_a_text_without_spaces_is_read():
    model = toxicity.Model(np.zeros(0, np.uint64), np.zeros(0, np.float32))
    begin = "今天天气很好我们一起去公园散步"
    scores = model.score(pa.array([begin + "然后回家吃饭", begin + "然后回家睡觉", "a" * 40 + "b", "a" * 40 + "c"]))
    assert len(set(scores.tolist())) == 4
    words, windows, owner = toxicity.words_and_windows(pa.array(["x" * 95 + " yes", "", "no"]))
    assert [int((windows[owner == i] > 0).sum()) for i in range(3)] == [5, 0, 1]
