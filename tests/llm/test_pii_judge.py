from tradelake.llm import pii


def test_equal_scores_are_accepted_or_refused_together():
    assert pii.calibrate([(0.9, 1.0), (0.9, 0.0)]) == float("inf")
    assert pii.calibrate([(0.9, 1.0), (0.5, 1.0), (0.5, 0.0)]) == 0.9
    assert pii.calibrate([(0.9, 1.0), (0.5, 1.0)]) == 0.5
    assert pii.calibrate([]) == float("inf")


def test_years_are_no_personal_data(spark):
    # Made-up texts; the number in the last one stands for a real phone number.
    texts = ["population 1999 2000 2001 2002 by year", "between 1987 1988 1991 nothing", "call (212) 555-0147 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [s["kind"] for s in r["personal_spans"]] for r in pii.find_personal_data(docs).collect()}
    assert found == {0: [], 1: [], 2: ["phone"]}
