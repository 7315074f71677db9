"""Read-only reports for accountants: payment gaps, receivables, payouts and documents."""
