import csv
import os

from listingflow.sources.csv import read_csv


def _write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, quoting=csv.QUOTE_MINIMAL)
        w.writerow(header)
        w.writerows(rows)


def test_columns_bound_by_header_name_across_files(spark, scratch):
    folder = os.path.join(scratch, "export")
    os.makedirs(folder)
    # Made-up listing cells for the test, including quotes, commas and a newline.
    _write(os.path.join(folder, "a.csv"), ["product_id", "about_product", "rating"],
           [["P1", 'say "hi", ok', "4.2"], ["P2", "two\nlines", ""]])
    _write(os.path.join(folder, "b.csv"), ["rating", "product_id", "about_product"],
           [["3.9", "P3 ", "plain"]])
    cols = ["product_id", "about_product", "rating", "category"]
    got = {r.product_id: (r.about_product, r.rating, r.category)
           for r in read_csv(spark, folder, columns=cols, multi_line=True).collect()}
    assert got == {"P1": ('say "hi", ok', "4.2", None), "P2": ("two\nlines", None, None),
                   "P3 ": ("plain", "3.9", None)}


def test_single_line_mode_splits_quoted_newlines(spark, scratch):
    path = os.path.join(scratch, "one.csv")
    _write(path, ["product_id", "about_product"], [["P1", "two\nlines"]])
    rows = read_csv(spark, path, columns=["product_id", "about_product"], multi_line=False).collect()
    assert len(rows) == 2
