-- Each root takes the smallest label among the roots that it shares a contact with, until none changes.
WITH RECURSIVE rooted AS (
    SELECT root, regexp_replace(ddd1, '[^0-9]', '', 'g') AS area,
           regexp_replace(telefone_1, '[^0-9]', '', 'g') AS line,
           lower(regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS mailbox
    FROM branches WHERE is_latest AND root IS NOT NULL
), holders AS (
    SELECT root, 'phone ' || area || ' ' || line AS contact FROM rooted WHERE area <> '' AND ltrim(line, '0') <> ''
    UNION
    SELECT root, 'mail ' || mailbox FROM rooted WHERE mailbox <> ''
), labelled (root, group_root) USING KEY (root) AS (
    SELECT DISTINCT root, root FROM rooted
    UNION ALL
    SELECT h.root, min(offer.group_root)
    FROM (SELECT contact, min(group_root) AS group_root FROM labelled JOIN holders USING (root) GROUP BY contact) offer
    JOIN holders h USING (contact)
    JOIN recurring.labelled so_far ON so_far.root = h.root
    WHERE offer.group_root < so_far.group_root
    GROUP BY h.root
)
SELECT root, group_root, count(*) OVER (PARTITION BY group_root) AS group_size FROM labelled
