"""Expected output schemas of the built-in queries. Downstream users depend on these columns and types."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

RESULT_TYPES = {
    "answer_accuracy": "model_name string, outputs bigint, rated bigint, correct bigint, accuracy double",
    "any_year_join": "id1 bigint, id2 bigint, similarity double, same_year boolean",
    "approx_cart_neighbours": "cart_id bigint, year int, id bigint, similarity double",
    "approx_frequent_items": "item string, estimate bigint",
    "approx_similarity_join": "year1 int, id1 bigint, year2 int, id2 bigint, similarity double",
    "approx_year_overlap": "year1 int, year2 int, items1 bigint, items2 bigint, similarity double",
    "audit_purchase_files": (
        "file_name string, lines bigint, blank bigint, wrong_width bigint, bad_id bigint, bad_date bigint, "
        "no_item bigint, valid bigint"
    ),
    "basket_clusters": "year int, id bigint, cluster_year int, cluster_id bigint, cluster_size bigint",
    "basket_size_profile": (
        "year int, baskets bigint, distinct_items bigint, mean_size double, median_size int, p99_size int, "
        "max_size int, top_item string, top_share double"
    ),
    "build_baskets": "year int, id bigint, size int, basket array<string>",
    "build_examples": (
        "conv_id bigint, n_messages int, "
        "messages array<struct<role:string,content:array<struct<type:string,text:string>>>>"
    ),
    "candidate_pairs": "year1 int, id1 bigint, year2 int, id2 bigint, size1 int, size2 int",
    "canonical_item_names": "item string, lines bigint, canonical string, spellings bigint",
    "cart_containment": "cart_id bigint, year int, id bigint, overlap int, containment double, basket_size int",
    "cart_recommendations": "cart_id bigint, rank int, item string, votes bigint",
    "cart_search": "cart_id bigint, year int, id bigint, overlap int, similarity double",
    "cleaned_name_join": "id1 bigint, id2 bigint, similarity double",
    "collate_conversations": (
        "shard int, shard_pos bigint, conv_id bigint, batch_id bigint, step bigint, input_ids array<int>, "
        "attention_mask array<int>, labels array<int>"
    ),
    "collate_examples": (
        "split string, shard int, shard_pos bigint, example_id bigint, batch_id bigint, step bigint, "
        "input_ids array<int>, attention_mask array<int>, labels array<int>, pixel_values array<float>"
    ),
    "collate_saved_datasets": (
        "split string, shard int, shard_pos bigint, example_key string, batch_id bigint, step bigint, "
        "input_ids array<int>, attention_mask array<int>, labels array<int>, pixel_values array<float>"
    ),
    "complete_baskets": "year int, id bigint, hidden string, suggestions array<string>",
    "decode_tokens": "output_id bigint, prompt_id bigint, n_tokens int, text string",
    "dense_basket_clusters": "year int, id bigint, kind string, cluster_year int, cluster_id bigint",
    "document_similarity_join": "id1 bigint, id2 bigint, similarity double",
    "encode_baskets": "year int, id bigint, size int, tokens array<bigint>",
    "estimate_jaccard_scores": "review_id bigint, estimate double",
    "estimate_pair_count": "percent int, estimate bigint",
    "evaluate_models": "model_name string, example_id bigint, tokens int, loss double",
    "frequent_itemsets": "itemset array<string>, support bigint, years int, lift double",
    "identical_baskets": (
        "first_year int, first_id bigint, basket array<string>, baskets bigint, years int, last_year int"
    ),
    "incremental_similarity_join": (
        "id1 bigint, id2 bigint, old_similarity double, new_similarity double, change string"
    ),
    "jaccard_scores": "review_id bigint, size1 int, size2 int, overlap int, similarity double",
    "merge_basket_store": "year int, id bigint, basket array<string>, change string, gained int",
    "nearest_baskets": "year int, id bigint, rank int, other_year int, other_id bigint, similarity double",
    "order_similarity_join": "id1 bigint, id2 bigint, similarity double",
    "overlap_join": "year1 int, id1 bigint, year2 int, id2 bigint, overlap int, jaccard double, cosine double",
    "pad_and_mask_batches": (
        "output_id bigint, batch_id bigint, step bigint, input_ids array<int>, attention_mask array<int>, "
        "labels array<int>"
    ),
    "padding_by_batch_size": (
        "split string, batch_size int, batches bigint, tokens bigint, padding bigint, max_cells bigint"
    ),
    "pair_differences": (
        "year1 int, id1 bigint, year2 int, id2 bigint, kept array<string>, dropped array<string>, "
        "added array<string>, similarity double"
    ),
    "prefix_index": "year int, id bigint, pos int, token bigint, size int",
    "prepare_inference_inputs": (
        "prompt_id bigint, input_ids array<int>, attention_mask array<int>, pixel_values array<float>"
    ),
    "prepare_lines": "record_id string, item string, date_text string, id bigint, year int, problem string",
    "prepare_photos": "path string, readable boolean, height int, width int, rgb binary",
    "preprocess_images": "path string, pixel_values array<float>",
    "pruning_funnel": (
        "percent int, after_prefix bigint, after_year bigint, after_length bigint, after_position bigint, "
        "matches bigint"
    ),
    "quantity_weighted_join": "year1 int, id1 bigint, year2 int, id2 bigint, similarity double",
    "rank_items": "item string, freq bigint, rank bigint",
    "rarity_weighted_join": "year1 int, id1 bigint, year2 int, id2 bigint, similarity double",
    "read_examples": (
        "path string, row_no bigint, split string, "
        "messages array<struct<role:string,content:array<struct<type:string,text:string>>>>, "
        "image_digests array<string>"
    ),
    "read_images": "path string, readable boolean, height int, width int, rgb binary",
    "read_transactions": "record_id string, item string, quantity int, date_text string, price double",
    "render_chat": "example_id bigint, split string, text string",
    "reorder_chains": (
        "year int, id bigint, parent_year int, parent_id bigint, root_year int, root_id bigint, depth int, "
        "root_similarity double"
    ),
    "repeat_classifier": "review_id bigint, probability double",
    "repeat_rate_by_year": (
        "earlier_year int, later_year int, pairs bigint, mean_similarity double, baskets bigint, repeated bigint, "
        "repeat_rate double"
    ),
    "representative_baskets": "year int, id bigint, rep_year int, rep_id bigint, similarity double",
    "resize_images_bicubic": "path string, samples array<int>",
    "resume_shard_export": (
        "split string, shard int, examples bigint, batches bigint, steps bigint, tokens bigint, padding bigint, "
        "without_image bigint"
    ),
    "resume_year_backfill": "year1 int, id1 bigint, year2 int, id2 bigint, similarity double",
    "run_similarity_job": "line_no bigint, value string",
    "shard_examples": "split string, shard int, shard_pos bigint, example_id bigint, batch_id bigint, step bigint",
    "similar_items": "item1 string, item2 string, freq1 bigint, freq2 bigint, together bigint, similarity double",
    "similarity_join": "id1 bigint, id2 bigint, similarity double",
    "stream_build_examples": (
        "chat_id bigint, n_messages int, edits bigint, "
        "messages array<struct<role:string,content:array<struct<type:string,text:string>>>>"
    ),
    "stream_cart_matches": "cart_id bigint, matches bigint, year int, id bigint, similarity double",
    "stream_item_frequencies": "year int, item string, freq bigint",
    "stream_preprocess_images": "path string, pixel_values array<float>",
    "stream_purchase_ingest": "year int, id bigint, lines bigint, size int",
    "stream_similarity_join": "year1 int, id1 bigint, year2 int, id2 bigint, similarity double",
    "threshold_sweep": "percent int, pairs bigint, baskets bigint",
    "tokenize_texts": "doc_id bigint, input_ids array<int>, n_tokens int",
    "top_pairs": "rank int, year1 int, id1 bigint, year2 int, id2 bigint, overlap int, similarity double",
    "tune_threshold": "percent int, tp bigint, fp bigint, fn bigint, f1 double, best boolean",
    "validate_examples": (
        "example_id bigint, split string, image_path string, height int, width int, markers int, problem string"
    ),
}


def assert_result_types(query_name: str, result_df: DataFrame) -> None:
    if query_name in RESULT_TYPES:
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(RESULT_TYPES[query_name]).simpleString()
        )
