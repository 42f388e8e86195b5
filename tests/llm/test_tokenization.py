import json
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomtide.llm import queries
from roomtide.llm.bpe import PrefixEncoder
from roomtide.llm.tokenization import TokenizerCodec, decode_ids, encode_texts
from tests.llm.corpus import add_conflicting_columns, generate_text, texts
from tests.support import to_multiset, create_dataframe, get_sample_data_dir

FRAGMENTS = [
    *"aA'sStrelmd 1٣²  \t\n\r\v\x1c\x85\xa0 　​\0.,!?<|>éÉéİΣσßǅ日😀",
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> </w> the ing 's 'll aaaa".split(),
]
TRICKY_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "byte_bpe_50k.json"])
def codecs(request):
    tokenizer_path = queries.tokenizer_file().with_name(request.param)
    return TokenizerCodec(tokenizer_path.read_bytes()), Tokenizer.from_file(
        str(tokenizer_path)
    )


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(queries.tokenizer_file()))


def round_trip_with_library(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return token_ids, tokenizer.decode(token_ids, skip_special_tokens=False)


def assert_matches_library(codecs, input_texts: list[str]):
    codec, reference_tokenizer = codecs
    token_ids = codec.encode(pa.array(input_texts))
    expected = [
        round_trip_with_library(reference_tokenizer, text) for text in input_texts
    ]
    assert list(zip(token_ids.to_pylist(), codec.decode(token_ids))) == expected


@settings(max_examples=500, deadline=None)
@given(st.lists(TRICKY_TEXT | st.text(), min_size=1))
def test_matches_library_on_arbitrary_text(codecs, input_texts):
    assert_matches_library(codecs, input_texts)


def test_matches_library_on_full_vocabulary_and_common_characters(codecs):
    tokens = [
        token.removesuffix("</w>").replace("Ġ", " ") for token in codecs[1].get_vocab()
    ]
    token_pairs = [
        first + second for first, second in zip(sorted(tokens), sorted(tokens, key=len))
    ]
    character_cases = [f"{c} {c}a{c}  {c}{c}\n{c}" for c in map(chr, range(0x3100))]
    assert_matches_library(codecs, tokens + token_pairs + character_cases)


def test_rejects_out_of_order_merges_and_unsupported_tokenizers():
    with pytest.raises(ValueError, match="later merge"):
        PrefixEncoder({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])
    tokenizer_config = json.loads(queries.tokenizer_file().read_bytes())
    tokenizer_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        TokenizerCodec(json.dumps(tokenizer_config).encode())


def test_handles_edge_case_rows(spark, library):
    input_texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "a" * 200_001,
        generate_text(1, 200_000, "bb"),
    ]
    docs_df = add_conflicting_columns(
        texts(spark, [(None, text) for text in input_texts])
    )
    tokenizer_path = queries.tokenizer_file()
    result_rows = (
        decode_ids(encode_texts(docs_df, tokenizer_path), tokenizer_path)
        .toArrow()
        .to_pylist()
    )
    assert to_multiset((row["text"],) for row in result_rows) == to_multiset(
        zip(input_texts)
    )
    for row in result_rows:
        assert (row["token_ids"], row["decoded_text"]) == round_trip_with_library(
            library, row["text"]
        )
    assert encode_texts(texts(spark, []), tokenizer_path).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids_df = create_dataframe(
        spark, [(None,), ([None, -1, 320, 2**40, 49407],)], "token_ids array<long>"
    )
    result_df = decode_ids(token_ids_df, queries.tokenizer_file()).select(
        "decoded_text"
    )
    assert to_multiset(result_df) == to_multiset([("",), ("a</w> <|endoftext|>",)])


def test_digests_match_library_on_sample_data(spark, library):
    data_dir = get_sample_data_dir("sf0.001")
    expected = []
    for row in queries.read_corpus_table(spark, data_dir).collect():
        token_ids, decoded = round_trip_with_library(library, row.text)
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), decoded)
        ]
        expected.append((row.doc_id, len(token_ids), *digests))
    assert to_multiset(queries.tokenize_documents(spark, data_dir)) == to_multiset(
        expected
    )
