"""End-to-end loads: scrape to snapshot, snapshot to staging, staging to catalog."""
