"""Batch jobs. Each exported job takes `(spark, data_dir)` and returns a DataFrame."""

from slopefit.plans.backtests import compare_saved_models, walk_forward_backtest
from slopefit.plans.diagnostics import (
    block_gradient,
    feature_collinearity,
    feature_scales,
    loss_gradient,
    moment_matrix,
    step_size_limit,
)
from slopefit.plans.explanations import explain_predictions, select_features_and_train
from slopefit.plans.feedback import train_from_feedback
from slopefit.plans.full_batch import (
    gd_fit,
    gd_fit_converged,
    gd_fit_through_origin,
    line_search_fit,
    momentum_fit,
    wide_gd_fit,
)
from slopefit.plans.incremental import incremental_refit
from slopefit.plans.minibatch import (
    local_descent_averaging,
    minibatch_gd_fit,
    resume_training,
    sampled_gd_fit,
)
from slopefit.plans.monitoring import (
    error_by_segment,
    evaluate_late_labels,
    feature_drift,
    residual_quantiles,
    residuals_by_decile,
    worst_residuals,
)
from slopefit.plans.objectives import (
    elastic_net_path,
    fit_with_source_kind,
    huber_fit,
    weighted_fit,
)
from slopefit.plans.per_source import per_source_fit, per_source_scoring
from slopefit.plans.prediction_table import upsert_predictions
from slopefit.plans.preparation import (
    assemble_features,
    minibatch_assign,
    validate_training_rows,
)
from slopefit.plans.promotion import retrain_and_promote, warm_start_fit
from slopefit.plans.recovery import (
    evaluate_recovery,
    hidden_model_labels,
    recover_planted_model,
    recover_planted_wide_model,
)
from slopefit.plans.scoring import (
    predict_dense,
    predict_sparse,
    saved_model_scoring,
    score_with_model_in_force,
    shadow_scoring,
)
from slopefit.plans.sparse import sparse_adaptive_fit, sparse_gd_fit, sparse_ridge_fit
from slopefit.plans.training import (
    fit_transform_holdout,
    impute_train_and_score,
    train_and_evaluate,
    train_and_save_model,
    train_from_text_lines,
)
from slopefit.plans.tuning import (
    cross_validate,
    early_stopping_fit,
    fit_param_maps,
    learning_curve,
)
from slopefit.plans.uncertainty import (
    bootstrap_intervals,
    influential_rows,
    least_squares_summary,
    prediction_intervals,
)

__all__ = [
    "assemble_features",
    "block_gradient",
    "bootstrap_intervals",
    "compare_saved_models",
    "cross_validate",
    "early_stopping_fit",
    "elastic_net_path",
    "error_by_segment",
    "evaluate_late_labels",
    "evaluate_recovery",
    "explain_predictions",
    "feature_collinearity",
    "feature_drift",
    "feature_scales",
    "fit_param_maps",
    "fit_transform_holdout",
    "fit_with_source_kind",
    "gd_fit",
    "gd_fit_converged",
    "gd_fit_through_origin",
    "hidden_model_labels",
    "huber_fit",
    "impute_train_and_score",
    "incremental_refit",
    "influential_rows",
    "learning_curve",
    "least_squares_summary",
    "line_search_fit",
    "local_descent_averaging",
    "loss_gradient",
    "minibatch_assign",
    "minibatch_gd_fit",
    "moment_matrix",
    "momentum_fit",
    "per_source_fit",
    "per_source_scoring",
    "predict_dense",
    "predict_sparse",
    "prediction_intervals",
    "recover_planted_model",
    "recover_planted_wide_model",
    "residual_quantiles",
    "residuals_by_decile",
    "resume_training",
    "retrain_and_promote",
    "sampled_gd_fit",
    "saved_model_scoring",
    "score_with_model_in_force",
    "select_features_and_train",
    "shadow_scoring",
    "sparse_adaptive_fit",
    "sparse_gd_fit",
    "sparse_ridge_fit",
    "step_size_limit",
    "train_and_evaluate",
    "train_and_save_model",
    "train_from_feedback",
    "train_from_text_lines",
    "upsert_predictions",
    "validate_training_rows",
    "walk_forward_backtest",
    "warm_start_fit",
    "weighted_fit",
    "wide_gd_fit",
    "worst_residuals",
]
