import hashlib
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tallyloom.llm.bpe import decode, encode
from tallyloom.llm.queries import token_digests
from tallyloom.llm.tokens import ids_to_array, ids_to_bytes, tokenizer_file
from tallyloom.llm.word_bpe import encode_lower_cased
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_document_rows
from tests.support.spark import collect_by_key, get_physical_plan, values

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"


def adversarial_texts():
    """Generate texts that mix all kinds of token boundaries and cover every Unicode plane."""
    rng = random.Random(1)
    fragments = [
        *"  \n\n\t\r\x1c\x85\xa0 　'.,!<1aZéÉßΣİ́٣東😀",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    chars = [
        chr(code_point)
        for code_point in (
            *range(0xD800),
            *range(0xE000, 0x20000),
            *range(0x20000, 0x110000, 97),
        )
    ]
    unicode_texts = [
        "".join(f" a{char}'s{char} {char}." for char in chars[offset::40])
        for offset in range(40)
    ]
    return [
        *EDGE_CASE_TEXTS,
        prose(100_000, 1),
        *unicode_texts,
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]


def in_small_blocks(docs, path):
    return encode(docs, path, block_bytes=10_000).withColumn("ids", ids_to_bytes("ids"))


def with_little_memory(docs, path):
    return encode_lower_cased(docs, path, table_bytes=10_000)


@pytest.mark.parametrize(
    ("encoder", "name"),
    [(in_small_blocks, BYTE_LEVEL), (with_little_memory, WORD_ENDS)],
)
def test_token_ids_match_reference_tokenizer(spark, encoder, name):
    rows = [
        *enumerate(adversarial_texts()),
        (None, "no id"),
        (None, "no id"),
        (3, "a second text under one id"),
    ]
    encoded_df = encoder(documents(spark, rows), tokenizer_file(name))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encodings = tokenizer.encode_batch_fast(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = Counter(
        (doc_id, *encoding.ids)
        for (doc_id, _), encoding in zip(rows, encodings, strict=True)
    )
    assert (
        not Counter(
            (doc_id, *ids)
            for doc_id, ids in values(encoded_df, "doc_id", ids_to_array("ids"))
        )
        - expected
    )
    assert encoded_df.count() == len(rows)


def test_encode_decode_round_trips_without_shuffling_documents(spark):
    rows = list(enumerate([*EDGE_CASE_TEXTS, *adversarial_texts()[-200:]]))
    path = tokenizer_file(BYTE_LEVEL)
    decoded_df = decode(encode(documents(spark, rows), path), path)
    assert "Exchange hashpartitioning" not in get_physical_plan(decoded_df)
    assert collect_by_key(decoded_df, "doc_id", "text") == {
        doc_id: text or "" for doc_id, text in rows
    }


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(2)
    path = tokenizer_file(BYTE_LEVEL)
    id_lists = [
        [],
        [50256, 99_999, 0],
        *(rng.choices(range(300), k=30) for _ in range(200)),
    ]
    rows = [(ids, 7, 7, 7) for ids in (None, [None, 65], *id_lists)]
    decoded_df = decode(
        spark.createDataFrame(rows, "ids array<long>, text int, id int, piece int"),
        path,
    )
    expected = Tokenizer.from_file(path).decode_batch(
        [[], [65], *id_lists], skip_special_tokens=False
    )
    assert values(decoded_df, "text", "id", "piece") == [
        (text, 7, 7) for text in expected
    ]


def test_empty_input_returns_no_rows(spark):
    path = tokenizer_file(BYTE_LEVEL)
    assert values(decode(encode(documents(spark, []), path), path)) == []
    assert (
        values(encode_lower_cased(documents(spark, []), tokenizer_file(WORD_ENDS)))
        == []
    )


@pytest.mark.parametrize(
    ("encoder", "name"), [(encode, WORD_ENDS), (encode_lower_cased, BYTE_LEVEL)]
)
def test_rejects_incompatible_tokenizer(spark, encoder, name):
    with pytest.raises(ValueError, match="expected a"):
        encoder(documents(spark, []), tokenizer_file(name))


def test_token_digests_match_reference_on_sample(spark, sample_export):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL))

    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    actual = collect_by_key(
        token_digests(spark, sample_export),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        doc_id: compute_digests(text)
        for doc_id, text in read_document_rows(sample_export)
    }
