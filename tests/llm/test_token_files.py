import os
import zlib
from types import SimpleNamespace

import numpy as np
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from streamfit.llm import token_files
from streamfit.llm.token_files import WordEncoder, decode_ranks, encode_ranks, read_token_files, tokenized, write_token_files
from streamfit.session import work_path
from tests.llm.rows import noisy_texts, table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WHOLE = Tokenizer.from_file(PATH)
ENCODER = WordEncoder(open(PATH, encoding="utf-8").read())


def whole(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=12), st.text("aAbs'tl1 2.!-<|>\n\t\x0b\x0céÉİΣ́ ", max_size=20), st.sampled_from(["<|endoftext|>", "<|EndOfText|>", "it's", "I'LL", "x***"]))))
def test_word_by_word_equals_the_whole_text(parts):
    text = "".join(parts)
    assert np.frombuffer(ENCODER.encode(text.encode()), "<u4").tolist() == whole(text)


def test_texts_encoded_together_equal_the_whole_texts(monkeypatch):
    monkeypatch.setattr(token_files, "PIECE_BYTES", 2000)
    encoder = WordEncoder(open(PATH, encoding="utf-8").read())
    for seed in range(5):
        texts = ["", *(t or "" for t in noisy_texts(seed)), "l'été Straße, 12½ дом。東京 हिन्दी", "a<|endoftext|>B <|", "'", "s", ""]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_all(texts)] == [whole(t) for t in texts]


def test_capital_letters_before_marks_keep_their_case_until_they_are_composed():
    text = "J\u030c H\u0331 W\u030a"
    assert np.frombuffer(ENCODER.encode(text.encode()), "<u4").tolist() == whole(text)


def test_words_of_plain_letters_need_the_merge_model_only():
    encoder, text = WordEncoder(open(PATH, encoding="utf-8").read()), "Élève, größer: 10 домов*** niño"
    without_encode = SimpleNamespace(normalizer=WHOLE.normalizer, pre_tokenizer=WHOLE.pre_tokenizer, model=WHOLE.model)
    encoder.tokenizer = without_encode
    assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == whole(text)


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_ranks_round_trip(values):
    assert decode_ranks(*encode_ranks(np.array(values, np.uint32)), len(values)).tolist() == values


def test_files_hold_all_ids_in_order(spark):
    texts = noisy_texts(5) + ["long " * 300_000]
    path = work_path(spark, "token-test")
    write_token_files(table(spark, texts), path, open(PATH, encoding="utf-8").read())
    rows, at = sorted(read_token_files(spark, path).collect()), 0
    sums = sorted(tokenized(table(spark, texts), PATH).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r, s, t in zip(rows, sums, texts):
        assert r.ids == [*whole(t), 1] and (r.start, r.n_tokens) == (at, len(r.ids)) == (s.start, s.n_tokens)
        assert s.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        at += len(r.ids)


def test_empty_table_and_rows_without_an_id(spark):
    assert tokenized(table(spark, []), PATH).count() == 0
    assert [tuple(r)[:3] for r in tokenized(table(spark, [(None, "a"), (2, None), (2, None)]), PATH).orderBy("start").collect()] == [(2, 0, 1), (2, 1, 1)]
