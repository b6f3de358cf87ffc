import pytest

import corpus_pipeline
from surgery_atlas.llm import linking, simhash
from surgery_atlas.workspace import stage
from tests.llm.support import (
    EDGE_CASE_ROWS,
    get_broadcast_inputs,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)


def test_each_stage_transforms_previous_stage_output(spark):
    footer = generate_text("footer", 30)
    story = generate_text("story", 400, line_words=50)
    rows = [
        (
            100 + i,
            f"{generate_text(i)}\n{apply_random_edits(footer, i % 2, i)}",
            "en",
            "web" if i % 8 else "news",
        )
        for i in range(80)
    ]
    # The low-quality documents are synthetic test data.
    rows += [(200, " | ".join(generate_text("junk").split())), (201, "too short")]
    rows += [
        (202, story),
        (203, story),
        (204, story.replace("\n", " ")),
        *EDGE_CASE_ROWS,
    ]
    rows += [(300, generate_text("unlabelled"), None, None), (None, None, None, None)]
    input_df = docs_df = with_clashing_columns(documents(spark, rows))
    outputs = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, ""), name)
        assert docs_df.dtypes == input_df.dtypes
        outputs[name] = {row.doc_id: row.text for row in docs_df.collect()}

    clean_ids = set(range(100, 180))
    assert outputs["quality_rules"].keys() & range(100, 205) == clean_ids | {
        202,
        203,
        204,
    }
    assert [
        doc_id for doc_id in clean_ids if "\n" in outputs["line_dedup"][doc_id]
    ] == [100]
    assert outputs["line_dedup"][202] == story and outputs["line_dedup"][203] == ""
    assert outputs["simhash_near_dedup"].keys() & range(100, 205) == clean_ids | {
        202,
        203,
    }
    mixed_ids = outputs["source_mixing"].keys()
    assert 203 not in mixed_ids and 20 < len(mixed_ids & clean_ids) < 80
    packed_df = corpus_pipeline.packing(spark, docs_df, "")
    assert {piece.doc_id for piece in packed_df.collect()} == mixed_ids


@pytest.mark.parametrize(
    "texts, pieces", [([], 0), ([None, generate_text(0), generate_text(0)], 1)]
)
def test_run_reads_from_data_directory(spark, tmp_path, texts, pieces):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == pieces


def test_near_dedup_broadcasts_neither_variants_nor_bucket_members(spark, monkeypatch):
    broadcast_inputs = {}

    def stage_spy(df, label):
        broadcast_inputs.setdefault(label, set()).update(get_broadcast_inputs(df))
        return stage(df, label)

    monkeypatch.setattr(linking, "stage", stage_spy)
    monkeypatch.setattr(simhash, "TILE_SIDE", 2)
    story = generate_text("story", 2000)
    docs_df = documents(
        spark, [apply_random_edits(story, 1, seed) for seed in range(20)]
    )
    assert corpus_pipeline.simhash_near_dedup(spark, docs_df, "").count() < 20
    assert (
        "Generate" not in broadcast_inputs["links"] and not broadcast_inputs["spokes"]
    )
