"""The models (staging, ledger, star schema, marts), reports and quality suite."""
