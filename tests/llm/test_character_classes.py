"""Pieces of byte-level BPE for every character that a text can hold."""

import tiktoken

from vulnlake.llm import byte_bpe


def test_all_characters_encode_as_by_the_library():
    ranks = byte_bpe.parse_ranks(byte_bpe.read_file(byte_bpe.default_ranks()))
    library = tiktoken.Encoding("split", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.Encoder(ranks)
    for plane in range(0, 0x110000, 0x4000):
        characters = [chr(i) for i in range(plane, plane + 0x4000) if not 0xD800 <= i < 0xE000]
        text = "".join(f"{c}'s a{c}" for c in characters)
        ids, _ = encoder.encode([text])
        assert ids.tolist() == library.encode_ordinary(text)


def test_token_counts_are_those_of_the_encoded_texts(spark):
    texts = ["It's  been 12 days,\n\nhasn't it?", "", None, "naïve 東京 😀", "a" * 3000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    counted = {r["doc_id"]: r["n_tokens"] for r in byte_bpe.with_token_counts(docs).collect()}
    assert counted == {r["doc_id"]: len(r["ids"]) for r in byte_bpe.with_tokens(docs).collect()}
