-- uses: discover_folders
SELECT folder, processed, false AS is_new FROM folder_ledger
UNION ALL
SELECT folder, false, true
FROM discover_folders ANTI JOIN folder_ledger USING (folder)
WHERE folder_date BETWEEN DATE '2022-03-01' AND DATE '2022-03-02'
