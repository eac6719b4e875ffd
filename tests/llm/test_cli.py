import pytest

from playcast.llm.cli import main
from tests.llm.corpora import corpus


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path, capsys):
    corpus(spark, ["ab c", "a b c", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = ["exact-copies", f"--data={tmp_path}", f"--output={tmp_path / 'out'}"]
    main(args)
    with pytest.raises(SystemExit, match="1"):
        main(args)
    assert "already exists" in capsys.readouterr().err
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(output_df.select("doc_id", "keep_id").collect()) == [
        (0, 1),
        (1, 1),
        (2, 2),
    ]
