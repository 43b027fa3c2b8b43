"""Registry of the jobs and streams exposed by the CLI."""

from creditloom.plans.audits import bank_names, inquiry_log, join_keys, model_inputs
from creditloom.plans.extract import (
    borrowers,
    bureau,
    delinquency,
    export,
    feature_table,
    known_at_funding,
    leads,
    loans,
    model_rows,
    payments,
    publishing,
    refresh,
)
from creditloom.plans.monitoring import (
    drift,
    feature_profiles,
    funded_loans,
    quality,
    releases,
)
from creditloom.plans.portfolio import (
    buckets,
    inquiries,
    lateness,
    linked_borrowers,
    returns,
)
from creditloom.plans.scoring import (
    applications,
    explanations,
    extracted_loans,
    offers,
    requests,
)
from creditloom.plans.training import (
    artifacts,
    default_model,
    promotion,
    recalibration,
    scorecard,
    tuning,
    validation,
    zero_payment,
)
from creditloom.streaming import (
    delinquency_state,
    fatal_returns,
    lead_matches,
    loan_scores,
    risk_scores,
    scoring_service,
)

BATCH_JOBS = (
    # Extract
    feature_table.loan_feature_extract,
    refresh.loan_feature_refresh,
    publishing.catalog_extract_waterfall,
    export.training_window_export,
    model_rows.loan_model_rows,
    loans.new_loans,
    borrowers.loan_borrower_emails,
    borrowers.borrower_profile,
    borrowers.employer_income_class,
    leads.loan_leads_window,
    payments.loan_first_payments,
    delinquency.loan_prior_day_delinquency,
    bureau.latest_risk_score,
    bureau.loan_bureau_inquiries,
    known_at_funding.bureau_facts_at_funding,
    # Scoring
    applications.score_batch,
    offers.score_applicants_with_offers,
    applications.score_table_upsert,
    applications.prepare_features,
    applications.rare_to_mode,
    extracted_loans.extract_and_score,
    extracted_loans.loan_score_spread,
    requests.score_requests,
    requests.validate_score_requests,
    explanations.decline_reasons,
    # Training
    artifacts.fit_missing_values,
    artifacts.fit_rare_categories,
    artifacts.fit_target_encoder,
    default_model.train_default_model,
    default_model.train_from_warehouse,
    default_model.reject_inference,
    validation.cross_validate_model,
    tuning.tune_boosted_trees,
    validation.monthly_backtest,
    zero_payment.train_zero_payment_model,
    scorecard.logistic_baseline,
    recalibration.score_recalibration,
    promotion.release_promotion_gate,
    # Monitoring
    quality.model_qa_report,
    quality.score_cutoff_table,
    quality.score_deciles,
    quality.segment_model_quality,
    quality.feature_outage_impact,
    releases.release_coverage,
    releases.release_swap_sets,
    releases.approx_roc_auc,
    feature_profiles.feature_information_value,
    feature_profiles.approx_feature_quantiles,
    drift.request_feature_drift,
    drift.score_drift_by_month,
    funded_loans.bureau_score_power,
    funded_loans.score_band_outcomes,
    # Portfolio
    returns.default_rate_by_channel,
    returns.vintage_return_curves,
    buckets.delinquency_roll_rates,
    buckets.delinquency_history_merge,
    lateness.delinquency_backfill,
    lateness.borrower_late_spells,
    inquiries.inquiry_velocity,
    inquiries.approx_distinct_inquirers,
    linked_borrowers.linked_borrower_groups,
    # Audits
    join_keys.warehouse_orphan_audit,
    join_keys.extract_fanout_audit,
    join_keys.approx_hot_join_keys,
    inquiry_log.inquiry_match_audit,
    model_inputs.ambiguous_profiles,
    model_inputs.default_label_reconciliation,
    bank_names.bank_name_spellings,
    bank_names.bank_spelling_groups,
)

# Jobs that run on catalog tables instead of a warehouse folder.
CATALOG_JOBS = (publishing.publish_feature_table,)

STREAMS = (
    scoring_service.start_scoring_service,
    scoring_service.start_request_file_service,
    scoring_service.start_score_monitor,
    loan_scores.start_loan_scoring,
    risk_scores.start_latest_risk_scores,
    lead_matches.start_lead_matching,
    fatal_returns.start_fatal_return_alerts,
    delinquency_state.start_delinquency_state,
)

# Jobs that replay a stored table through each stream, with restarts.
REPLAYS = (
    scoring_service.score_requests_stream,
    scoring_service.stream_score_monitor,
    loan_scores.stream_new_loan_scores,
    risk_scores.stream_latest_risk_score,
    lead_matches.stream_loan_lead_match,
    fatal_returns.stream_fatal_returns,
    delinquency_state.stream_delinquency_state,
)
