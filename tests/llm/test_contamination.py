from crmlens.llm.contamination import contaminated, without_contaminated

ITEM = "A train with Anna leaves the old station at 40 km per hour and a second one at 60 km per hour; when does it pass, asks Anna"
NEW = ITEM.replace("40", "55").replace("60", "75.5").replace("Anna", "Bruno").replace("km", "miles")
MIXED = ITEM.replace("40 km", "55 miles").replace("with Anna", "with Carla").replace("60", "75")
CLEAN = "the old station is near the river and nobody knows when the next train leaves from there at this hour of the day"


def test_copies_and_new_values_are_found_and_chance_is_not(spark):
    questions = [(1, ITEM), (2, None), (3, "too short"), (None, CLEAN), (4, "1 2 3 4 5 6 7 8 9 10 11 12")]
    benchmark = spark.createDataFrame([(*q, 1) for q in questions], "item_id long, text string, doc int")
    rows = [
        (1, f"Before. {ITEM}. After"), (2, f"{CLEAN} {NEW} {CLEAN}"), (3, MIXED), (4, CLEAN), (5, None), (6, ""), (None, ITEM),
        (7, "9 8 7 6 5 4 3 2 1 0 1 2 3"), (8, f"{CLEAN} " * 2000 + ITEM.upper().lower()), (1, f"Before. {ITEM}. After"),
        (9, " ".join(ITEM.split()[:8])), (10, ITEM.replace("old station", "old and grey station")),
    ]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, item int, words string")
    got = {(r.doc_id, r.item_id, r.changed) for r in contaminated(docs, benchmark).collect()}
    assert got == {(1, 1, False), (2, 1, True), (8, 1, False), (10, 1, False)}
    plan = contaminated(docs, benchmark)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    kept = without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 5
    assert contaminated(docs.limit(0), benchmark).count() == contaminated(docs, benchmark.limit(0)).count() == 0


def test_runs_of_numbers_and_repeated_lines_are_no_copies(spark):
    numbers = "Which of these values comes next in the long row that our teacher wrote down today 3 1 4 1 5 9 2 6"
    row = "The next eight numbers in this row are 1 2 3 4 5 6 7 8"
    line = "please read the terms of use before you"
    repeated = f"{line} answer how many red apples four hungry children can share fairly among each other at noon"
    benchmark = spark.createDataFrame([(1, numbers), (2, repeated), (3, row)], "item_id long, text string")
    rows = [
        (1, " ".join(map(str, range(1000)))), (2, "scores 7 7 1 2 3 4 5 6 8"), (3, f"{line} go. " * 50), (4, numbers), (5, repeated),
        (6, "the scores are 30 40 50 60 70 80 90 10"), (7, row.replace("8", "9")),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.share for r in contaminated(docs, benchmark).collect()}
    assert got == {(4, 1): 1.0, (5, 2): 1.0, (7, 3): 1.0}


def test_short_items_and_items_of_numbers_are_found_word_for_word(spark):
    questions = {
        1: "What is the capital of France?", 2: "12 + 30 + 45 + 7 + 81 + 96 + 23 + 58 = 352", 3: "Add 17 25 and 31 46 58 60 72",
        4: "What is the total of three and five?", 5: "France", 6: "The capital",
    }
    benchmark = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    rows = [(k, f"They ask, {q} Nobody knows") for k, q in questions.items()]
    rows = rows[:4] + [(5, "What is the capital of Spain?"), (6, "12 + 31 + 44 + 8 + 80 + 97 + 22 + 59 = 353"), (7, "Add 18 26 and 32 47 59 61 73"), (8, "France")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.share, r.changed) for r in contaminated(docs, benchmark).collect()}
    assert got == {(k, k, 1.0, False) for k in range(1, 5)}
