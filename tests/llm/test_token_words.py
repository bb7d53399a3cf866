"""Words of many texts encoded together, against the tokenizer library text by text."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vulnlake.llm.token_files import END_ID, WordEncoder, default_tokenizer, split_words

# Made up for the test: marks inside words, combining characters, white space of all kinds.
TEXTS = [
    "The end. THE END, the end", None, "", "a.b ,c .,d.. it's, 'S.s don't.'s A.", "H̱. ẖ Å İ, Été. İx",
    " \n\t tab\tand\r\nline end \n", "<|endoftext|>, x</w> 12.5,3 \U0001f600. 中文,a", "\n",
]


def test_texts_encoded_together_equal_the_library():
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    library = Tokenizer.from_file(default_tokenizer())
    library.encode_special_tokens = True
    expected = [[*library.encode(text or "", add_special_tokens=False).ids, END_ID] for text in TEXTS]
    for texts in (pa.array(TEXTS), pa.array(["x", *TEXTS]).slice(1), pa.array(TEXTS)[::-1][::-1]):
        ids, counts = encoder.encode(texts)
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected
    for texts in ([None, ""], []):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        assert ids.tolist() == [END_ID] * len(texts) and counts.tolist() == [1] * len(texts)


def test_words_share_one_form():
    words, bounds = split_words(pa.array(["The the. THE,", None, "the"]))
    assert words.to_pylist() == ["the", "the", ".", "the", ",", "the"] and bounds.tolist() == [0, 5, 5, 6]
