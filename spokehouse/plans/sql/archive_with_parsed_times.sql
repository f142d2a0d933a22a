-- uses: readable_times
SELECT r.*, s.parsed AS start_time, e.parsed AS end_time
FROM rentals_archive_2022 r
LEFT JOIN readable_times s ON s.text = r.start_t
LEFT JOIN readable_times e ON e.text = r.end_t
