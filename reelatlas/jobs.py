"""Registry of the jobs available from the command line."""

from reelatlas import streaming
from reelatlas.plans import (
    catalog,
    charts,
    clusters,
    end_to_end,
    graph,
    ingest,
    lookups,
    maps,
    records,
    steps,
    text,
    tuning,
)

_JOBS = (
    end_to_end.film_map_from_pages,
    end_to_end.recommend_from_pages,
    end_to_end.recommend_from_films,
    end_to_end.recommend_per_crawl,
    ingest.validate_responses,
    ingest.flatten_pages,
    ingest.record_field_census,
    ingest.pages_to_refetch,
    ingest.crawl_health,
    ingest.feed_rank_changes,
    ingest.catalog_from_pages,
    ingest.catalog_per_crawl,
    catalog.clean_films,
    catalog.popular_feed,
    catalog.recent_feed,
    catalog.feed_by_popularity,
    catalog.recent_feed_by_year,
    catalog.catalog_from_films,
    catalog.catalog_with_popularity_feed,
    catalog.full_catalog,
    catalog.film_quality_report,
    catalog.ambiguous_titles,
    records.merge_feed_records,
    records.feed_overlap,
    records.film_text_history,
    records.upsert_films,
    text.overview_tokens,
    text.vocabulary_idf,
    text.vocabulary_approx,
    text.term_counts,
    text.tfidf_vectors,
    text.tfidf_french_stop_words,
    text.dense_vectors,
    text.film_keywords,
    text.vocabulary_coverage,
    text.vocabulary_drift,
    graph.knn_graph,
    graph.knn_graph_nonempty,
    graph.knn_graph_approx,
    graph.knn_graph_dense,
    graph.fuzzy_weights,
    graph.fuzzy_graph,
    graph.neighbour_hubs,
    graph.graph_components,
    graph.spectral_start,
    graph.pca_start,
    maps.embed_films_2d,
    maps.optimize_layout,
    maps.spectral_layout_from_graph,
    maps.align_refitted_map,
    maps.place_unmapped_films,
    maps.map_neighbours,
    maps.map_trustworthiness,
    tuning.layout_parameter_search,
    clusters.cluster_map_points,
    clusters.kmeans_from_given_centres,
    clusters.cluster_count_sweep,
    clusters.cluster_text_vectors,
    charts.scatter_export,
    charts.cluster_silhouette,
    charts.cluster_profiles,
    charts.cluster_top_terms,
    charts.cluster_genre_purity,
    charts.map_density_grid,
    charts.scatter_sample,
    lookups.closest_recent_film,
    lookups.ten_closest_recent,
    lookups.closest_recent_for_all_films,
    lookups.closest_recent_in_cluster,
    lookups.answer_lookups,
    lookups.backtest_lookups,
    lookups.resolve_titles,
    lookups.missing_title_suggestions,
    lookups.recommendation_exposure,
    lookups.match_distance_quantiles,
    lookups.match_genre_agreement,
    lookups.explain_matches,
    lookups.closest_recent_by_text,
    lookups.closest_recent_to_description,
    lookups.closest_recent_by_text_approx,
    steps.scan_pages,
    steps.records_to_table,
    steps.parse_release_date,
    steps.filter_min_votes,
    steps.filter_release_year,
    steps.tag_category,
    steps.union_feeds,
    steps.tokenize,
    steps.split_coordinates,
    steps.kmeans_assign,
    steps.attach_model_columns,
    steps.title_exists,
    steps.resolve_anchor,
    steps.filter_candidates,
    steps.exclude_same_title,
    steps.closest_item,
    streaming.stream_catalog_from_pages,
    streaming.stream_popular_feed,
    streaming.stream_vocabulary,
    streaming.stream_film_vectors,
    streaming.stream_answer_lookups,
    streaming.stream_daily_lookups,
    streaming.refresh_map_incrementally,
)

JOBS = {job.__name__: job for job in _JOBS}
