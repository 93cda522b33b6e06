SELECT unnest(['anime', 'manga']) AS kind
