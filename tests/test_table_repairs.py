"""Tables cut over several pages; the cells are made up for these tests."""

from procurelake.plans import table_cells


def _table(spark, rows):
    cells = [(doc, page, row, col, text, None, continues)
             for doc, page, row, texts, continues in rows for col, text in enumerate(texts)]
    return spark.createDataFrame(cells, table_cells.CELL_SCHEMA)


def _rows(cells):
    table = table_cells.concat_page_tables(table_cells.stitch_split_cells(cells))
    return [(r.doc_id, r.table_row, r.cells, r.header) for r in table.orderBy("doc_id", "table_row").collect()]


def test_cell_over_three_pages_keeps_all_parts(spark):
    cells = _table(spark, [
        ("a", 1, 0, ["Item"], False), ("a", 1, 1, ["first"], False), ("a", 1, 2, ["alpha "], True),
        ("a", 2, 0, ["Item"], False), ("a", 2, 1, ["beta "], True),
        ("a", 3, 0, ["gamma"], False), ("a", 3, 1, ["last"], False)])
    assert _rows(cells) == [("a", 1, ["first"], ["Item"]), ("a", 2, ["alpha beta gamma"], ["Item"]),
                            ("a", 3, ["last"], ["Item"])]


def test_two_split_cells_on_one_page_stay_apart(spark):
    cells = _table(spark, [
        ("a", 1, 0, ["Item"], False), ("a", 1, 1, ["one "], True),
        ("a", 2, 0, ["more"], False), ("a", 2, 1, ["two "], True), ("a", 3, 0, [None], False)])
    assert _rows(cells) == [("a", 1, ["one more"], ["Item"]), ("a", 2, ["two "], ["Item"])]


def test_table_may_start_on_any_page(spark):
    cells = _table(spark, [
        ("b", 4, 0, ["No", "Item"], False), ("b", 4, 1, ["1", "pad"], False),
        ("b", 5, 0, ["No", "Item"], False), ("b", 5, 1, ["2", "tape"], False)])
    assert _rows(cells) == [("b", 1, ["1", "pad"], ["No", "Item"]), ("b", 2, ["2", "tape"], ["No", "Item"])]


def test_no_cells(spark):
    assert _rows(_table(spark, [])) == []
