import random
import tempfile

import pytest

from tokomart.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tokomart-test-"))
    yield session


@pytest.fixture(scope="session")
def texts():
    """Texts made up for the tests: random words, copies, edited copies and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéñß", k=rng.randint(2, 7))) for _ in range(400)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    base = text(150)
    out = [base, base, base.replace(" ", "\n", 9), None, "", " \t\n", "one two", "ONE two", text(6000)]
    for _ in range(12):  # edited copies of one text, some of them far from each other
        edited = base.split()
        for at in rng.sample(range(150), rng.randint(1, 6)):
            edited[at] = rng.choice(words)
        out.append(" ".join(edited))
    passage = text(90)
    out += [f"{text(70)} {passage} {text(70)}" for _ in range(6)]
    out += ["ab" * 400, "<|endoftext|> x  y\x1cz 12,3 don't 漢字 👩‍👧", text(3) + "\n" + "x" * 30]
    return out + [text(rng.randint(1, 120)) for _ in range(30)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids, and columns named like ones that operators use themselves."""
    rows = [(10 * i, t, "source", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
