"""Each job with a reference SQL statement returns exactly what the statement returns."""

import pytest

from helpers import assert_same_rows, rows_of
from vellum.plans import feeds, pagemap, scribe, screening

CASES = [
    (scribe.page_outlier_filter, scribe.OUTLIER_FILTER_SQL),
    (scribe.scribe_class_filter, scribe.SCRIBE_FILTER_SQL),
    (scribe.scribe_label_index, scribe.LABEL_INDEX_SQL),
    (scribe.page_feature_vectors, scribe.FEATURE_VECTORS_SQL),
    (scribe.page_preview, scribe.PREVIEW_SQL),
    (scribe.page_missing_counts, scribe.MISSING_COUNTS_SQL),
    (scribe.page_column_summary, scribe.COLUMN_SUMMARY_SQL),
    (scribe.page_feature_correlation, scribe.FEATURE_CORRELATION_SQL),
    (scribe.page_boxplot_stats, scribe.BOXPLOT_STATS_SQL),
    (scribe.scribe_class_counts, scribe.CLASS_COUNTS_SQL),
    (scribe.page_variance_select, scribe.VARIANCE_SELECT_SQL),
    (scribe.page_undersample, scribe.UNDERSAMPLE_SQL),
    (scribe.page_oversample, scribe.OVERSAMPLE_SQL),
    (scribe.page_union_all, scribe.UNION_ALL_SQL),
    (scribe.page_rebalance, scribe.REBALANCE_SQL),
    (scribe.page_rebalance_to_target, scribe.REBALANCE_TO_TARGET_SQL),
    (scribe.page_train_test_split, scribe.TRAIN_TEST_SPLIT_SQL),
    (scribe.page_shard_export, scribe.SHARD_EXPORT_SQL),
    (scribe.page_csv_roundtrip, scribe.CSV_ROUNDTRIP_SQL),
    (scribe.page_knn_full_features, scribe.KNN_FULL_FEATURES_SQL),
    (screening.screening_zero_to_missing, screening.ZERO_TO_MISSING_SQL),
    (screening.screening_mean_impute, screening.MEAN_IMPUTE_SQL),
    (screening.screening_feature_scaling, screening.FEATURE_SCALING_SQL),
    (screening.screening_class_ratio, screening.CLASS_RATIO_SQL),
    (screening.screening_class_weights, screening.CLASS_WEIGHTS_SQL),
    (screening.screening_feature_auc, screening.FEATURE_AUC_SQL),
    (screening.screening_naive_bayes_weights, screening.NAIVE_BAYES_SQL),
    (pagemap.node_coordinate_truncation, pagemap.COORDINATE_TRUNCATION_SQL),
    (pagemap.node_row_ids, pagemap.ROW_IDS_SQL),
    (pagemap.node_label_join, pagemap.LABEL_JOIN_SQL),
    (pagemap.edge_triplets, pagemap.EDGE_TRIPLETS_SQL),
    (pagemap.node_knn_graph, pagemap.KNN_GRAPH_SQL),
    (pagemap.link_merge, pagemap.LINK_MERGE_SQL),
    (pagemap.same_cluster_links, pagemap.SAME_CLUSTER_LINKS_SQL),
    (pagemap.graph_store_roundtrip, pagemap.STORE_ROUNDTRIP_SQL),
    (pagemap.graph_indexed_export, pagemap.INDEXED_EXPORT_SQL),
    (pagemap.node_triangles, pagemap.TRIANGLES_SQL),
    (pagemap.node_pagerank, pagemap.PAGERANK_SQL),
    (pagemap.node_components, pagemap.COMPONENTS_SQL),
    (pagemap.node_communities, pagemap.COMMUNITIES_SQL),
    (feeds.table_shapes, feeds.TABLE_SHAPES_SQL),
    (feeds.table_profile_report, feeds.PROFILE_REPORT_SQL),
    (feeds.action_log_validation, feeds.ACTION_VALIDATION_SQL),
    (feeds.salary_line_quarantine, feeds.SALARY_QUARANTINE_SQL),
    (feeds.salary_compact_export, feeds.SALARY_TOTALS_REFERENCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, duck, scale, job, sql):
    import os

    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    got = rows_of(job(spark, folder).collect())
    want = rows_of(duck(scale).execute(sql).fetchall())
    assert_same_rows(got, want)
