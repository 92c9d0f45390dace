-- The standing complaint spikes.
-- uses: complaint_spikes
SELECT * EXCLUDE (is_spike), complaints_count - baseline AS excess FROM complaint_spikes WHERE is_spike
