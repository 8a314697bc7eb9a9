-- uses: extract_links
SELECT DISTINCT folder, links.url || href AS url, string_split(links.url || href, '/')[-1] AS file_name
FROM folder_ledger JOIN extract_links AS links ON links.url = 'https://archive.example/' || folder
WHERE NOT processed AND contains(href, '.csv')
