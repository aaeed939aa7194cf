"""Registry of the reports that run on a directory of tables, keyed by name."""

from tallymill.plans import (
    areas,
    flat_similarity,
    flat_sizes,
    houses,
    listings,
    matrices,
    pages,
    price_features,
    price_models,
    price_networks,
    review_models,
    reviews,
    traffic,
)
from tallymill.streaming import replays

_REPORTS = (
    traffic.traffic_store_provisioning,
    traffic.antenna_message_validation,
    traffic.antenna_hourly_backfill,
    traffic.user_quota_breaches,
    traffic.antenna_window_totals_replay,
    traffic.antenna_archive_hour_rewrite,
    replays.antenna_stream_job,
    replays.antenna_stream_enrichment,
    replays.antenna_stream_quota_alerts,
    listings.listing_column_audit,
    listings.listing_numeric_profile,
    listings.listing_approximate_profile,
    listings.listing_column_modes,
    listings.listing_outlier_fences,
    listings.listing_column_screening,
    listings.listing_postcode_repair,
    listings.listing_frequency_extremes,
    listings.postcode_area_counts,
    listings.listing_range_rules,
    listings.listing_histograms,
    listings.price_box_summary,
    listings.listing_absolute_correlations,
    listings.listing_association_matrix,
    listings.listing_three_way_split,
    listings.listing_standard_scaling,
    listings.listing_minmax_scaling,
    areas.room_type_price_anova,
    areas.room_type_price_rank_test,
    areas.priciest_areas_size_anova,
    areas.three_bedroom_share_test,
    areas.area_density_curves,
    areas.area_size_density_curves,
    areas.area_size_bedroom_histograms,
    areas.area_bedroom_price_boxes,
    areas.area_correlation_matrices,
    areas.area_price_regression,
    areas.price_stepwise_selection,
    flat_sizes.area_size_completeness,
    flat_sizes.area_size_tukey,
    flat_sizes.area_size_clusters,
    flat_sizes.area_size_dendrogram,
    flat_sizes.area_cluster_silhouette,
    flat_sizes.size_stepwise_selection,
    flat_sizes.size_gaussian_model,
    flat_sizes.size_cluster_model,
    flat_sizes.size_holdout_residuals,
    flat_sizes.size_model_significance,
    flat_sizes.size_residual_density,
    flat_sizes.size_what_if_scoring,
    flat_similarity.similar_flats_job,
    flat_similarity.flat_principal_components,
    flat_similarity.flat_component_scores,
    flat_similarity.flat_component_cluster_separation,
    flat_similarity.flat_neighbours_approximate,
    price_features.listing_image_dataset_job,
    price_features.image_pixel_scaling,
    price_models.price_lasso_search,
    price_models.log_price_lasso_predictions,
    price_models.price_feature_elimination,
    price_models.price_class_random_search,
    price_models.price_decision_tree,
    price_models.price_random_forest,
    price_models.price_bagged_trees_search,
    price_models.listing_price_model_job,
    price_models.listing_price_scoring,
    price_networks.price_dense_network,
    price_networks.image_price_network,
    price_networks.hybrid_price_model_job,
    houses.house_gradient_descent_job,
    houses.house_regression_report,
    houses.house_year_series_lookup,
    matrices.order_weighted_cost,
    matrices.embedding_singular_vectors,
    matrices.embedding_low_rank_rebuild,
    matrices.embedding_cosine_neighbours,
    matrices.embedding_neighbours_approximate,
    matrices.image_compression_job,
    reviews.review_balanced_sample,
    reviews.review_text_normalisation,
    reviews.review_spelling_job,
    reviews.review_stemmed_words,
    reviews.review_sentence_words,
    reviews.review_corpus_size,
    reviews.review_top_trigrams,
    reviews.review_frequent_trigrams_approximate,
    reviews.review_bag_of_words,
    reviews.review_tfidf_weights,
    reviews.review_padded_sequences,
    review_models.review_sentiment_job,
    review_models.review_labelling_job,
    review_models.review_prepare_and_train_job,
    review_models.review_sentiment_scores,
    review_models.review_sequence_sentiment_job,
    review_models.review_word_vectors,
    review_models.review_learnt_vectors,
    pages.page_text_tokens,
    pages.page_similarity_job,
    pages.similar_page_pairs,
    pages.similar_page_pairs_approximate,
    pages.similar_page_word_vectors,
)

REPORTS = {report.__name__: report for report in _REPORTS}
