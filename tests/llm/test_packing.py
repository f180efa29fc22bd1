import os
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.conftest import prose
from viewlens.llm import jobs, packing


@pytest.fixture(scope="module")
def ranks():
    return jobs.rank_file()


def test_pieces_give_back_every_document(documents, odd_texts, ranks):
    from tokenizers import Tokenizer

    texts = odd_texts + [prose(n, 30 + 17 * n) for n in range(60)] + ["a  b   c \n\n d's 12 --- é"]
    texts += ["one <|endoftext|>two  <|endoftext|>\n<|endoftext|>", "<|endoftext|>", "<|endoftext"]
    rows = packing.pack(documents(texts).repartition(3), ranks, added=jobs.added_tokens()).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc, text in enumerate(texts):
        ids = []
        for start, part, total in sorted(pieces[doc]):
            assert start == len(ids)
            ids += part
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0] and total == len(ids)
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    tokens = sum(r.length for r in rows)
    assert len(windows) <= tokens / 1024 * 1.03 + 3


def test_spread_is_nearly_even():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 257, 500).tolist()
    sums = np.bincount(packing.spread(sizes, 60), sizes)
    assert len(sums) == 60 and sums.max() - sums.min() <= 20
    assert packing.windows_for([600, 600, 600], 1024).tolist() in ([0, 1, 2], [0, 2, 1], [1, 0, 2], [1, 2, 0], [2, 0, 1], [2, 1, 0])


def test_null_ids_and_empty_tables(documents, ranks):
    assert packing.pack(documents([None, "x"], [None, None]), ranks).count() == 2
    assert packing.pack(documents([]), ranks).count() == 0
