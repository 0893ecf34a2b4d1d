import pytest

from stockloom.llm.__main__ import COMMANDS, main
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_tuples


def test_query_writes_full_result(spark, tmp_path):
    rows = [
        (1, generate_text(1, 200)),
        (2, generate_text(2, 200)),
        (3, generate_text(1, 200)),
        (4, None),
        (None, generate_text(1, 200)),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "document_fingerprints",
            "--data",
            str(tmp_path),
            "--out",
            str(tmp_path / "out"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_tuples(output_df, "doc_id", "component_id") == [
        (None, None),
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 4),
    ]


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {query.__name__ for query in COMMANDS} <= set(
        capsys.readouterr().out.split()
    )
