-- uses: requeued_files AS sensor_files, no_keys AS stored_keys, described_facts
SELECT * FROM described_facts
