-- Each distinct date text without its remarks and the end of its range, cut into parts.
SELECT raw_value,
       '( ?[ap]m\b)?( ?(z|utc|gmt|[a-z]{1,2}[sd]t|[cew]et)\b)?( ?[+-]\d\d?(:?\d\d)?\b)?' AS zone,
       (' ' || lower(raw_value) || ' ')
           .regexp_replace('\([^()]*\)', ' ', 'g')
           .regexp_replace('\([^()]*\)', ' ', 'g')
           .regexp_replace('[\s\pZ]+', ' ', 'g')
           .regexp_replace('(\d)t(\d\d?:)', '\1 \2', 'g')
           .regexp_replace('\b([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?' || zone, ' ', 'g')
           .regexp_replace('[ ,]([01]?\d|2[0-3])\.[0-5]\d' || zone || '[ ,]', ' ', 'g')
           .regexp_replace('\b(mon|tues|wednes|thurs|fri|satur|sun)day\b', '', 'g')
           .regexp_replace('\b(mon|tue|wed|thu|fri|sat|sun|of)\b', '', 'g')
           .regexp_replace('(\d)(st|nd|rd|th)\b', '\1', 'g')
           .regexp_replace(' +', ' ', 'g')
           .trim(' ,./-')
           .regexp_replace('^([a-z]+\.? \d\d?) ?- ?\d\d?([ ,]+''?\d+)$', '\1\2')
           .regexp_replace(
               '^([a-z]+)\.? ?- ?(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*'
               || '([ ,.]+''?\d+)$', '\1\3')
           .regexp_replace('^(\d{4})-\d{4}$', '\1') AS plain,
       if(regexp_matches(plain, '^(\w+ - \w+ - \w+$|([a-z]+|[0-2]?\d|3[01]) - )'),
          plain, split_part(plain, ' - ', 1)) AS start,
       if(regexp_full_match(start, '\d{6}|\d{8}'), [start[:-5], start[-4:-3], start[-2:]],
          regexp_extract_all(start, '[^ ,./-]+')) AS parts
FROM (SELECT DISTINCT raw_value FROM date_texts)
