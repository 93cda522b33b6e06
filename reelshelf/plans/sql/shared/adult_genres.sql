-- The genres that are reported on, and deleted, by default.
SELECT unnest(['Hentai', 'Ecchi', 'Harem', 'Erotica', 'Magical Sex Shift',
               'Reverse Harem']) AS genre_name
