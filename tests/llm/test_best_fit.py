import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests.llm.conftest import prose
from viewlens.llm import best_fit


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")


def test_pieces_give_back_every_document(documents, odd_texts, tokenizer):
    from tokenizers import Tokenizer

    # Made up to hold marks that look like tokens, unusual white space and letters that normalise to others.
    tricky = ["one <|endoftext|>two <|ENDOFTEXT|> A<|startoftext|>b", "A\x0bb\x1cC\x85d E f", "Été ́ K İ ΣΣ \x01 a\x01b", "Don't 12,345... x"]
    texts = odd_texts + tricky + [prose(n, 30 + 17 * n) for n in range(40)] + [prose(99, 9000)]
    rows = best_fit.pack(documents(texts).repartition(2), tokenizer, chunk_chars=20_000).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.piece, r.start, ids))
        windows[r.sequence_id].append((r.offset, r.length))
    plain = Tokenizer.from_str(tokenizer)
    for doc, text in enumerate(texts):
        own = sorted(pieces[doc])
        assert [(piece, start) for piece, start, _ in own] == [(n, 4096 * n) for n in range(len(own))]
        assert sum([ids for _, _, ids in own], []) == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(len(ids) == 4096 for _, _, ids in own[:-1])
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(windows) <= sum(r.length for r in rows) / 4096 + 4


@pytest.mark.parametrize("most", [1, 3, 50])
def test_places_match_a_search_of_all_open_bins(most):
    bins, opened, free = best_fit.OpenBins(100, most), 0, {}
    for length in np.random.default_rng(most).integers(1, 101, 2000).tolist():
        number, offset = bins.place(length)
        fitting = [space for space in free.values() if space >= length]
        if fitting:
            assert free[number] == min(fitting) and offset == 100 - free[number]
        else:
            assert (number, offset) == (opened, 0)
            if length < 100 and len(free) == most:
                fullest = min(free.values())
                gone = [n for n, space in free.items() if space == fullest and n not in sum(bins.bins.values(), [])]
                assert len(gone) == 1
                del free[gone[0]]
            opened += 1
            free[number] = 100
        free[number] -= length
        if not free[number]:
            del free[number]
        assert len(free) == bins.count <= most


def test_rare_words_are_not_kept(tokenizer):
    tokens = best_fit.WordTokens(tokenizer, kept=5)
    first = tokens.encode(["a b c d e f g h"])
    assert len(tokens.known) == 5 and tokens.encode(["h g f e d c b a", "a b c d e f g h"])[1] == first[0]


def test_null_ids_and_empty_tables(documents, tokenizer):
    assert sorted(r.length for r in best_fit.pack(documents([None, "x"], [None, None]), tokenizer).collect()) == [1, 2]
    assert best_fit.pack(documents([]), tokenizer).count() == 0
