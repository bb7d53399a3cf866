"""What the toxicity model reads of a text."""

from vulnlake.llm.toxicity import word_buckets


def test_words_that_begin_alike_differ():
    assert set(word_buckets("lose path worth")) != set(word_buckets("loser pathetic worthless"))
    assert set(word_buckets("loser")) & set(word_buckets("losers"))
    assert set(word_buckets("Path, path")) == set(word_buckets("path"))
    assert len(word_buckets(None)) == len(word_buckets(" .")) == 0
