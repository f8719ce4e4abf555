-- uses: quality_summary, fpna_summary, tax_totals, alert_summary, auc_summary, workflow_summary
run_metrics AS (
    SELECT
        {'rows_ingested': q.rows_ingested, 'duplicate_rows_dropped': q.duplicate_rows_dropped,
         'rows_rejected_quality_gate': q.rows_rejected_quality_gate, 'rows_loaded_gold': q.rows_loaded_gold,
         'data_quality_pass_rate': q.data_quality_pass_rate} AS etl,
        {'months_covered': f.months_covered, 'asset_classes': f.asset_classes,
         'total_gross_volume_usd': CAST(f.total_gross_volume_usd AS DOUBLE),
         'months_flagged_over_5pct_variance': f.months_flagged_over_5pct_variance,
         'pct_month_asset_rows_flagged': f.pct_month_asset_rows_flagged} AS fpna,
        {'clients_processed': t.clients_processed, 'realized_lots': t.realized_lots,
         'wash_sale_flagged_lots': t.wash_sale_flagged_lots,
         'total_net_gain_loss_usd': CAST(t.total_net_gain_loss_usd AS DOUBLE),
         'total_estimated_tax_liability_usd': CAST(t.total_estimated_tax_liability_usd AS DOUBLE),
         'total_disallowed_wash_sale_loss_usd': CAST(t.total_disallowed_wash_sale_loss_usd AS DOUBLE)} AS tax,
        {'precision': a.precision, 'recall': a.recall, 'f1': a.f1, 'roc_auc': r.roc_auc,
         'n_flagged': a.n_flagged, 'n_ground_truth_anomalies': a.n_ground_truth_anomalies} AS aml,
        {'total_cases_opened': w.total_cases_opened, 'escalated_to_compliance': w.escalated_to_compliance,
         'cleared': w.cleared, 'open_cases': w.open_cases, 'sla_breaches': w.sla_breaches,
         'avg_cycle_time_hours': w.avg_cycle_time_hours} AS workflow
    FROM quality_summary q, fpna_summary f, tax_totals t, alert_summary a, auc_summary r, workflow_summary w
)
