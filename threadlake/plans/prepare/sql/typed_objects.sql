-- Reads the known keys of the JSON column doc of the table objects, which the caller defines.
-- A scalar in a text field is its spelling; any other value of the wrong type is null.
WITH sorted AS (
    SELECT
        *,
        [
            {
                'key': k,
                'type': json_type(doc, '$.' || k),
                'value': json_extract_string(doc, '$.' || k)
            }
            FOR k IN [
                'id', 'post_id', 'parent_id', 'author_id', 'created_at', 'title', 'content', 'url',
                'upvotes', 'downvotes', 'comment_count', 'collapsed', 'is_deleted',
                'author.id', 'author.name', 'author.description', 'author.avatarUrl',
                'author.karma', 'author.followerCount', 'author.followingCount',
                'author.isClaimed', 'author.isActive',
                'author.createdAt', 'author.lastActive', 'author.deletedAt',
                'community.id', 'community.name', 'community.display_name', 'community.description'
            ]
        ] AS found
    FROM objects
), maps AS (
    SELECT
        * EXCLUDE (found),
        map_from_entries(
            [(f.key, f.value) FOR f IN found IF f.type NOT IN ('OBJECT', 'ARRAY')]
        ) AS t,
        map_from_entries(
            [(f.key, try_cast(f.value AS BIGINT)) FOR f IN found IF f.type LIKE '%BIGINT']
        ) AS i,
        map_from_entries([(f.key, f.value = 'true') FOR f IN found IF f.type = 'BOOLEAN']) AS b
    FROM sorted
)
SELECT
    * EXCLUDE (t, i, b),
    t['id'] AS id,
    t['post_id'] AS post_id,
    t['parent_id'] AS parent_id,
    t['author_id'] AS author_id,
    t['created_at'] AS created_at,
    if(created_at LIKE '____-__-__T%', try_cast(created_at AS TIMESTAMPTZ), NULL) AS created,
    t['title'] AS title,
    t['content'] AS content,
    t['url'] AS url,
    i['upvotes'] AS upvotes,
    i['downvotes'] AS downvotes,
    i['comment_count'] AS comment_count,
    b['collapsed'] AS collapsed,
    t['is_deleted'] AS is_deleted,
    coalesce(lower(is_deleted) IN ('true', '1', 't', 'yes'), false) AS flagged,
    {
        'id': t['author.id'],
        'name': t['author.name'],
        'description': t['author.description'],
        'avatar_url': t['author.avatarUrl'],
        'karma': i['author.karma'],
        'follower_count': i['author.followerCount'],
        'following_count': i['author.followingCount'],
        'is_claimed': b['author.isClaimed'],
        'is_active': b['author.isActive'],
        'created_at': t['author.createdAt'],
        'last_active': t['author.lastActive'],
        'deleted_at': t['author.deletedAt']
    } AS author,
    coalesce(regexp_matches(t['author.deletedAt'], '[^\s\pZ\x0B\x85]'), false) AS author_deleted,
    t['community.id'] AS community_id,
    t['community.name'] AS community_name,
    t['community.display_name'] AS community_display_name,
    t['community.description'] AS community_description
FROM maps
