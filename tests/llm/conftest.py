import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_words


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, ties, and blank and long texts.

    All chat turns, credentials and personal data are synthetic.
    """
    rng = random.Random(0)
    item_text = " ".join(generate_words("item", 20))
    texts = [" ".join(generate_words(n, 5 + n)) for n in range(60)]
    texts += [
        None,
        None,
        "",
        " \n",
        "42!",
        texts[50],
        texts[50],
        texts[59] + " more",
        item_text.upper(),
    ]
    texts += [
        "again and " * 3_000,
        "colour " * 6 + "color " * 3,
        "token=hunter22 jo@example.com",
    ]
    vectors = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(40)]
    vectors += [None, vectors[0], [0.0] * 6, [None] * 6, [float("nan")] * 6]
    turns = [
        (1, 1, "assistant", "</s>"),
        (1, 0, "user", None),
        *[(2, None, None, "hello")] * 2,
    ]
    tables = {
        "documents": {
            "doc_id": range(-5, len(texts) - 5),
            "text": texts,
            "lang": rng.choices(["en", "en", None], k=len(texts)),
            "source": rng.choices(["a", "B", "", None], k=len(texts)),
        },
        "benchmark": {
            "item_id": [10, 10, 9, 8, None],
            "text": [item_text, item_text, item_text, None, "42"],
        },
        "embeddings": {
            "vec_id": range(45),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
        "conversations": dict(zip(["conv_id", "turn", "role", "text"], zip(*turns))),
    }
    corpus_dir = tmp_path_factory.mktemp("odd corpus")
    for table_name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)


@pytest.fixture(params=["odd_corpus", "shop_tables"])
def corpus(request):
    return request.getfixturevalue(request.param)
