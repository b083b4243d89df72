import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import by_id, generate_text
from tillhouse.llm.tables import PIECE_MODEL_FILE, get_tokenizer_path


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {i: generate_text(i, 100) for i in range(10)}
    # The password is a dummy test value.
    text_with_secret = f"{generate_text(20, 50)} password=madeup123 end"
    dirty_texts = [
        None,
        "12 34",
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{generate_text(21, 50)} {generate_text(99, 20)}",
        text_with_secret,
    ]
    texts = [*clean_texts.values(), *dirty_texts]
    columns = {
        "doc_id": range(16),
        "text": texts,
        "lang": ["en"] * 16,
        "source": ["s"] * 16,
    }
    columns["n_chars"] = [text and len(text) for text in texts]
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text(99, 20)]}),
        tmp_path / "benchmark.parquet",
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(PIECE_MODEL_FILE))
    )
    expected = {**clean_texts, 15: f"{generate_text(20, 50)} password=<SECRET> end"}
    assert by_id(result_df, "text", "n_chars", "ids", "intact") == {
        i: (text, len(text), reference_tokenizer.encode(text, add_eos=True), True)
        for i, text in expected.items()
    }
